-- needs: settled_bids
SELECT house_id, max(house_name) AS house_name, month,
  CAST(coalesce(sum(hammer_price) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,4)) AS turnover,
  CAST(coalesce(sum(hammer_price_eur) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,4)) AS turnover_eur
FROM settled_bids WHERE month IS NOT NULL
GROUP BY house_id, month
