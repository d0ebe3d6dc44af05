-- needs: attributed_bids, settled_bids
SELECT a.house_id, c.month AS cohort_month, c.source AS first_source,
  CAST((CAST(left(a.month, 4) AS INT) - CAST(left(c.month, 4) AS INT)) * 12 + CAST(right(a.month, 2) AS INT) - CAST(right(c.month, 2) AS INT) AS INT) AS months_since,
  count(DISTINCT a.user_id) AS active_bidders, count(DISTINCT a.user_id) FILTER (WHERE a.won) AS winners, count(DISTINCT a.lot_id) FILTER (WHERE a.won) AS lots_won,
  CAST(coalesce(sum(a.eur) FILTER (WHERE a.won), 0) AS DECIMAL(28,4)) AS hammer_eur
FROM (SELECT house_id, user_id, month, lot_id, false AS won, NULL AS eur FROM attributed_bids
      UNION ALL SELECT house_id, user_id, month, lot_id, true, hammer_price_eur FROM settled_bids WHERE outcome = 'win') a
JOIN (
  SELECT house_id, user_id, month, coalesce(attributed_source, 'uncertain') AS source
  FROM (SELECT house_id, user_id, month, ts, amount, attributed_source FROM attributed_bids
        UNION ALL SELECT house_id, user_id, month, ts, amount, attributed_source FROM settled_bids WHERE outcome = 'win')
  WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY house_id, user_id ORDER BY month, ts NULLS LAST, amount NULLS LAST, attributed_source NULLS LAST) = 1) c
  ON c.house_id = a.house_id AND c.user_id = a.user_id
GROUP BY ALL
