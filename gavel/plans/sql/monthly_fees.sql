-- needs: fee_rows, house_uplift_tier
SELECT r.house_id, r.house_name, r.month, r.turnover, r.turnover_eur, r.pricing_type, r.rate, r.min_fee,
  r.min_fee_eur, r.fixed_fee, r.fixed_fee_eur, r.fee_currency, r.fee_eur, r.uplift_eur, r.focal_turnover_eur,
  r.clicks, r.registrations, r.bidders, r.winners, t.house_tier
FROM fee_rows r JOIN house_uplift_tier t ON t.house_id = r.house_id
ORDER BY r.house_id, r.month
