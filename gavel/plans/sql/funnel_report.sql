-- needs: funnel_long
-- Fractions are rounded half up on integers scaled by 10^4 (all shares are non-negative).
SELECT l.house_id,
  CASE WHEN l.house_id = 'Total' THEN 'Total' ELSE h.house_name END AS house_name,
  l.source, l.metric,
  CAST(list_position(['clicks', 'registered', 'bidders', 'winners', 'bids', 'winning_lots', 'winning_value',
    'bids_per_bidder', 'lots_per_winner', 'lots_with_bids', 'underbidders', 'multi_lot_bidders', 'buyers_premium',
    'commission', 'total_commission', 'uplift', 'winning_value_eur', 'total_commission_eur', 'uplift_eur'], l.metric) AS INTEGER) AS metric_order,
  l.value, t.value AS total_value,
  CASE WHEN l.source = 'aggregator' AND l.metric IN ('registered', 'bidders', 'bids', 'winners', 'winning_lots', 'winning_value')
        AND t.value IS NOT NULL AND t.value <> 0 AND l.value IS NOT NULL
    THEN CAST((2 * 10000 * CAST(l.value * 10000 AS HUGEINT) + CAST(t.value * 10000 AS HUGEINT)) // (2 * CAST(t.value * 10000 AS HUGEINT)) AS DOUBLE) / 10000 END AS share_of_total,
  CASE WHEN l.source = 'aggregator' AND l.metric IN ('registered', 'bidders', 'winners')
        AND c.value IS NOT NULL AND c.value <> 0 AND l.value IS NOT NULL
    THEN CAST((2 * 10000 * CAST(l.value * 10000 AS HUGEINT) + CAST(c.value * 10000 AS HUGEINT)) // (2 * CAST(c.value * 10000 AS HUGEINT)) AS DOUBLE) / 10000 END AS per_click
FROM funnel_long l
LEFT JOIN funnel_long t ON t.house_id = l.house_id AND t.metric = l.metric
  AND t.source = CASE WHEN l.metric = 'clicks' THEN 'aggregator' ELSE 'Total' END
LEFT JOIN funnel_long c ON c.house_id = l.house_id AND c.metric = 'clicks' AND c.source = 'aggregator'
LEFT JOIN houses h ON CAST(h.house_id AS VARCHAR) = l.house_id
ORDER BY l.house_id, metric_order,
  CASE l.source WHEN 'aggregator' THEN 0 WHEN 'other' THEN 1 WHEN 'uncertain' THEN 2 WHEN 'Total' THEN 3 ELSE 4 END, l.source
