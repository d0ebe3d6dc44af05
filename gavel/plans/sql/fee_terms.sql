SELECT p.house_id, p.pricing_type, p.rate, p.min_fee,
  CAST(round(CAST(p.min_fee AS DECIMAL(24,4)) * x.eur_rate, 2) AS DECIMAL(18,2)) AS min_fee_eur,
  p.fixed_fee,
  CAST(round(CAST(p.fixed_fee AS DECIMAL(24,4)) * x.eur_rate, 2) AS DECIMAL(18,2)) AS fixed_fee_eur,
  p.currency AS fee_currency, p.billing_months
FROM pricing p
LEFT JOIN fx_rates x ON x.currency = p.currency
