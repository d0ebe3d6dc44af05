-- needs: period_settled
SELECT house_id, src AS source,
  count(DISTINCT user_id) FILTER (WHERE outcome = 'win') AS winners,
  count(DISTINCT lot_id) FILTER (WHERE outcome = 'win') AS winning_lots,
  CAST(coalesce(sum(hammer_price) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,4)) AS winning_value,
  CAST(coalesce(sum(hammer_price_eur) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,4)) AS winning_value_eur,
  CAST(coalesce(sum(buyers_premium) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,2)) AS buyers_premium,
  CAST(coalesce(sum(commission) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,2)) AS commission,
  CAST(coalesce(sum(buyers_premium + commission) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,2)) AS total_commission,
  CAST(coalesce(sum(total_commission_eur) FILTER (WHERE outcome = 'win'), 0) AS DECIMAL(28,4)) AS total_commission_eur
FROM period_settled
GROUP BY house_id, src
