-- needs: monthly_turnover, platform_fee, monthly_kpis, billing_month_fill
SELECT t.house_id, t.house_name, t.month, t.turnover, t.turnover_eur, f.pricing_type, f.rate, f.min_fee, f.min_fee_eur,
  f.fixed_fee, f.fixed_fee_eur, f.fee_currency, f.fee_eur, k.uplift_eur, k.focal_turnover_eur, k.clicks,
  k.registrations, k.bidders, k.winners
FROM monthly_turnover t
JOIN platform_fee f ON f.house_id = t.house_id AND f.month = t.month
JOIN monthly_kpis k ON k.house_id = t.house_id AND k.month = t.month
UNION ALL BY NAME
SELECT * FROM billing_month_fill
