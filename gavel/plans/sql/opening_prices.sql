SELECT w.house_id, w.lot_id, coalesce(b.low, w.amount) AS opening_price
FROM lot_wins w
LEFT JOIN (SELECT house_id, lot_id, min(current_high_bid) AS low FROM bid_audit
           WHERE current_high_bid IS NOT NULL GROUP BY house_id, lot_id) b
  ON b.house_id = w.house_id AND b.lot_id = w.lot_id
