-- needs: attributed_bids
SELECT *, coalesce(attributed_source, 'uncertain') AS src
FROM attributed_bids
WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07')
