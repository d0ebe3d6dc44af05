-- needs: period_bids
SELECT house_id, src AS source, count(DISTINCT user_id) AS bidders, count(*) AS bids,
  CASE WHEN count(DISTINCT user_id) = 0 THEN CAST(0 AS DECIMAL(18,2))
       ELSE CAST(CAST((200 * CAST(count(*) AS HUGEINT) + count(DISTINCT user_id)) // (2 * count(DISTINCT user_id)) AS DECIMAL(20,0))
                 * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS bids_per_bidder
FROM period_bids
GROUP BY house_id, src
