-- needs: monthly_clicks, registrations_extract, attributed_bids
SELECT house_id, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(lots_with_bids, 0) AS BIGINT) AS lots_with_bids,
  CAST(coalesce(registered, 0) AS BIGINT) AS registered, CAST(coalesce(registered_focal, 0) AS BIGINT) AS registered_focal
FROM (SELECT house_id, sum(clicks) AS clicks FROM monthly_clicks
      WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07') GROUP BY house_id) c
FULL JOIN (SELECT house_id, count(DISTINCT lot_id) AS lots_with_bids FROM attributed_bids
           WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07') GROUP BY house_id) l
  USING (house_id)
FULL JOIN (SELECT house_id, count(*) AS registered, count(*) FILTER (WHERE source = 'aggregator') AS registered_focal
           FROM registrations_extract
           WHERE strftime(ts AT TIME ZONE 'UTC', '%Y-%m') BETWEEN '2025-01' AND '2025-12'
             AND strftime(ts AT TIME ZONE 'UTC', '%Y-%m') NOT IN ('2025-06', '2025-07')
             AND session_id IS NOT NULL
           GROUP BY house_id) r
  USING (house_id)
WHERE coalesce(clicks, 0) <> 0 OR coalesce(lots_with_bids, 0) <> 0 OR coalesce(registered, 0) <> 0 OR coalesce(registered_focal, 0) <> 0
