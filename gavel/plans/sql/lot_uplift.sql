-- needs: lot_bid_summary, uplift_baseline, lot_price_tiers
SELECT m.house_id, m.lot_id, m.month, m.hammer_price,
  CAST(round(CAST(m.hammer_price AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) AS hammer_price_eur,
  m.opening_price, m.has_focal_bid, b.baseline, m.focal_final_bid,
  CAST(m.focal_final_bid - b.baseline AS DECIMAL(18,4)) AS uplift,
  CAST(round(CAST(m.focal_final_bid - b.baseline AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) AS uplift_eur,
  CASE WHEN m.winner_source = 'aggregator' THEN 1 ELSE 0 END AS is_focal_win,
  m.winner_source, t.price_tier, t.tier_order, t.tier_range, m.first_bid_source,
  CASE WHEN m.has_focal_bid = 0 THEN 'no_focal_bid'
       WHEN m.focal_final_bid IS NULL THEN 'no_valid_focal_bid'
       WHEN coalesce(m.first_bid_source = 'aggregator', FALSE) THEN 'focal_first'
       WHEN b.earlier_bid_found THEN 'earlier_lower_bid'
       ELSE 'opening_price' END AS method
FROM lot_bid_summary m
JOIN uplift_baseline b ON b.house_id = m.house_id AND b.lot_id = m.lot_id
LEFT JOIN lot_price_tiers t ON t.house_id = m.house_id AND t.lot_id = m.lot_id
LEFT JOIN fx_rates x ON x.currency = m.currency
WHERE m.month IS NOT NULL
