-- needs: settled_bids
SELECT house_id, coalesce(attributed_source, 'uncertain') AS source, count(DISTINCT lot_id) AS lots_won,
  CAST(coalesce(sum(hammer_price_eur), 0) AS DECIMAL(28,4)) AS hammer_eur, count(DISTINCT user_id) AS winners
FROM settled_bids WHERE outcome = 'win'
GROUP BY 1, 2
