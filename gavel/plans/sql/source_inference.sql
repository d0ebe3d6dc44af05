-- needs: matched_rows
SELECT user_id,
  count(*) FILTER (WHERE source = 'aggregator') AS focal_bids,
  count(*) FILTER (WHERE source = 'other') AS other_bids,
  CASE
    WHEN count(*) FILTER (WHERE source = 'aggregator') > count(*) FILTER (WHERE source = 'other') THEN 'aggregator'
    WHEN count(*) FILTER (WHERE source = 'aggregator') < count(*) FILTER (WHERE source = 'other') THEN 'other'
    ELSE first(source ORDER BY ts ASC NULLS FIRST, source ASC)
  END AS inferred_source
FROM matched_rows
WHERE user_id IS NOT NULL AND source IS NOT NULL
GROUP BY user_id
