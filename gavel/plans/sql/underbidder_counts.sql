-- needs: period_bids, period_settled
SELECT b.house_id, b.src AS source,
  count(DISTINCT b.user_id) FILTER (WHERE b.user_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM period_settled s WHERE s.outcome = 'win' AND s.house_id = b.house_id AND s.user_id = b.user_id)) AS underbidders
FROM period_bids b
GROUP BY b.house_id, b.src
