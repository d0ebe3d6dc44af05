-- Lots of auctions ending in 2025 with their sale result.
SELECT i.house_id, a.auction_id, a.start_ts, a.end_ts,
  strftime(a.end_ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
  i.lot_id, i.category_name AS house_category, i.lot_end_ts,
  w.amount AS hammer_price,
  CASE WHEN w.lot_id IS NOT NULL THEN coalesce(b.low, w.amount) END AS opening_price,
  w.bid_id AS winning_bid_id, w.winner_user_id AS winner_id,
  CAST(round(CAST(w.amount AS DECIMAL(20,4)) * CAST(w.premium_pct AS DECIMAL(12,4)) * CAST(0.01 AS DECIMAL(3,2)), 4) AS DECIMAL(18,4)) AS buyers_premium,
  w.commission
FROM inventory i
JOIN auctions a ON a.house_id = i.house_id AND a.auction_id = i.auction_id
LEFT JOIN lot_wins w ON w.house_id = i.house_id AND w.lot_id = i.lot_id
LEFT JOIN (SELECT house_id, lot_id, min(current_high_bid) AS low FROM bid_audit
           WHERE current_high_bid IS NOT NULL GROUP BY house_id, lot_id) b
  ON b.house_id = i.house_id AND b.lot_id = i.lot_id
WHERE a.end_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND a.end_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
