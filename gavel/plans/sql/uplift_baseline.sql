-- needs: lot_bid_summary, settled_bids
SELECT m.house_id, m.lot_id,
  CASE WHEN coalesce(m.first_bid_source = 'aggregator', FALSE) OR e.earlier IS NULL THEN m.opening_price ELSE e.earlier END AS baseline,
  NOT coalesce(m.first_bid_source = 'aggregator', FALSE) AND e.earlier IS NOT NULL AS earlier_bid_found
FROM lot_bid_summary m
LEFT JOIN (SELECT s.house_id, s.lot_id, max(s.amount) AS earlier
           FROM settled_bids s JOIN lot_bid_summary m2 ON m2.house_id = s.house_id AND m2.lot_id = s.lot_id
           WHERE s.ts < m2.first_focal_ts AND s.amount < m2.first_focal_amount
           GROUP BY s.house_id, s.lot_id) e
  ON e.house_id = m.house_id AND e.lot_id = m.lot_id
