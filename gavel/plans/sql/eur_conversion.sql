SELECT w.house_id, w.lot_id, h.currency,
  CAST(round(CAST(w.amount AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) AS hammer_eur,
  CAST(round(CAST(w.commission AS DECIMAL(24,4)) * x.eur_rate, 2) AS DECIMAL(18,2)) AS commission_eur
FROM lot_wins w
LEFT JOIN houses h ON h.house_id = w.house_id
LEFT JOIN fx_rates x ON x.currency = h.currency
