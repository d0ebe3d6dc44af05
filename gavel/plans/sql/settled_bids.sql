-- needs: settle_rows, synthetic_rows
SELECT s.house_id, s.house_name, s.month, s.lot_id, s.house_category, s.category_name, s.hammer_price,
  s.opening_price, s.winning_bid_id, s.winner_id,
  CAST(round(s.buyers_premium, 2) AS DECIMAL(18,2)) AS buyers_premium,
  CAST(round(s.commission, 2) AS DECIMAL(18,2)) AS commission,
  s.is_client, s.url, s.amount, s.currency, s.source, s.session_id, s.ts, s.ledger_bid_id, s.user_id,
  s.bid_type, s.has_ledger_match, s.match_type, s.attributed_source, s.outcome,
  CASE WHEN s.outcome = 'win' THEN CAST(s.buyers_premium + s.commission AS DECIMAL(18,4)) END AS total_commission,
  CASE WHEN s.outcome = 'win' THEN CAST(round(CAST(s.hammer_price AS DECIMAL(24,4)) * CAST(0.015 AS DECIMAL(6,4)), 2) AS DECIMAL(18,2)) END AS house_commission,
  CAST(round(CAST(s.hammer_price AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) AS hammer_price_eur,
  CAST(round(CAST(s.opening_price AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) AS opening_price_eur,
  CASE WHEN s.outcome = 'win' THEN
    CAST(round(CAST(s.buyers_premium + s.commission AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) END AS total_commission_eur
FROM (SELECT * FROM settle_rows UNION ALL BY NAME SELECT * FROM synthetic_rows) s
LEFT JOIN fx_rates x ON x.currency = s.currency
