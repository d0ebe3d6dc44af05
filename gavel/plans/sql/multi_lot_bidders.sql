-- needs: period_bids
SELECT house_id, source, count(*) AS multi_lot_bidders
FROM (SELECT house_id, src AS source, user_id FROM period_bids WHERE user_id IS NOT NULL
      GROUP BY house_id, src, user_id HAVING count(DISTINCT lot_id) > 1)
GROUP BY house_id, source
