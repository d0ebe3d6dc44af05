-- needs: lot_uplift, lot_results_extract
SELECT CASE WHEN grouping(house) = 1 THEN 'Total' ELSE house END AS house_id,
  CASE WHEN grouping(cat) = 1 THEN 'Total' ELSE cat END AS category,
  CASE WHEN grouping(tier) = 1 THEN 'Total' ELSE tier END AS price_tier,
  count(*) AS sold_lots, count(*) FILTER (WHERE has_focal_bid = 1) AS focal_lots, count(*) FILTER (WHERE is_focal_win = 1) AS focal_wins,
  CAST(coalesce(sum(eur), 0) AS DECIMAL(28,4)) AS sold_eur,
  CAST(coalesce(sum(eur) FILTER (WHERE has_focal_bid = 1), 0) AS DECIMAL(28,4)) AS focal_lots_eur,
  CAST(coalesce(sum(eur) FILTER (WHERE is_focal_win = 1), 0) AS DECIMAL(28,4)) AS focal_wins_eur,
  CAST(coalesce(sum(up), 0) AS DECIMAL(28,4)) AS uplift_eur,
  median(rise) FILTER (WHERE has_focal_bid = 1) AS focal_rise, median(rise) FILTER (WHERE has_focal_bid = 0) AS other_rise
FROM (SELECT CAST(u.house_id AS VARCHAR) AS house, coalesce(nullif(lower(trim(l.house_category)), ''), 'unknown') AS cat, u.price_tier AS tier,
        u.has_focal_bid, u.is_focal_win, u.hammer_price_eur AS eur, u.uplift_eur AS up,
        CASE WHEN u.opening_price > 0 THEN CAST(u.hammer_price AS DOUBLE) / CAST(u.opening_price AS DOUBLE) END AS rise
      FROM lot_uplift u LEFT JOIN lot_results_extract l USING (house_id, lot_id)
      WHERE u.month BETWEEN '2025-01' AND '2025-12' AND u.month NOT IN ('2025-06', '2025-07'))
GROUP BY CUBE (house, cat, tier)
