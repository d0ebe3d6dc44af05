-- needs: lot_prices, price_thresholds_exact
SELECT p.house_id, p.lot_id, p.house_name, p.lot_price,
  CASE WHEN p.lot_price < t.p50 THEN 'Low' WHEN p.lot_price < t.p80 THEN 'Mid' ELSE 'High' END AS price_tier,
  CAST(CASE WHEN p.lot_price < t.p50 THEN 1 WHEN p.lot_price < t.p80 THEN 2 ELSE 3 END AS INTEGER) AS tier_order,
  CASE WHEN p.lot_price < t.p50 THEN CAST(CAST(floor(t.min_price) AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(floor(t.p50) AS BIGINT) AS VARCHAR)
       WHEN p.lot_price < t.p80 THEN CAST(CAST(floor(t.p50) AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(floor(t.p80) AS BIGINT) AS VARCHAR)
       ELSE CAST(CAST(floor(t.p80) AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(ceil(t.max_price) AS BIGINT) AS VARCHAR) END AS tier_range,
  CASE WHEN p.lot_price < t.p50 THEN 'Bottom 50%' WHEN p.lot_price < t.p80 THEN '50% – 80%' ELSE 'Top 20%' END AS percentile_range,
  t.p50, t.p80
FROM lot_prices p CROSS JOIN price_thresholds_exact t
