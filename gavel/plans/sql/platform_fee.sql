-- needs: monthly_turnover, fee_terms
SELECT t.house_id, t.month, t.turnover_eur, f.pricing_type, f.rate, f.min_fee, f.min_fee_eur, f.fixed_fee,
  f.fixed_fee_eur, f.fee_currency,
  CAST(CASE f.pricing_type
    WHEN 'Percent' THEN round(CAST(t.turnover_eur AS DECIMAL(24,4)) * f.rate, 2)
    WHEN 'Fixed' THEN f.fixed_fee_eur
    WHEN 'Hybrid' THEN CASE WHEN f.rate IS NULL OR f.min_fee_eur IS NULL THEN NULL
                            ELSE round(greatest(CAST(t.turnover_eur AS DECIMAL(24,4)) * f.rate, f.min_fee_eur), 2) END
  END AS DECIMAL(18,2)) AS fee_eur
FROM monthly_turnover t
LEFT JOIN fee_terms f ON f.house_id = t.house_id
