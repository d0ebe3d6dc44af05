-- needs: monthly_turnover, fee_terms, settled_bids
SELECT o.house_id, n.house_name, o.month,
  CAST(0 AS DECIMAL(28,4)) AS turnover, CAST(0 AS DECIMAL(28,4)) AS turnover_eur,
  f.pricing_type, f.rate, f.min_fee, f.min_fee_eur, f.fixed_fee, f.fixed_fee_eur, f.fee_currency,
  CAST(CASE f.pricing_type WHEN 'Fixed' THEN f.fixed_fee_eur WHEN 'Hybrid' THEN f.min_fee_eur END AS DECIMAL(18,2)) AS fee_eur,
  CAST(0 AS DECIMAL(28,4)) AS uplift_eur, CAST(0 AS DECIMAL(28,4)) AS focal_turnover_eur,
  CAST(0 AS BIGINT) AS clicks, CAST(0 AS BIGINT) AS registrations, CAST(0 AS BIGINT) AS bidders, CAST(0 AS BIGINT) AS winners
FROM (SELECT DISTINCT house_id, month FROM (
        SELECT house_id, unnest(CASE
          WHEN billing_months IS NOT NULL THEN billing_months
          WHEN pricing_type IN ('Fixed', 'Hybrid') THEN ['2025-01', '2025-02', '2025-03', '2025-04', '2025-05', '2025-06',
                                                         '2025-07', '2025-08', '2025-09', '2025-10', '2025-11', '2025-12']
          ELSE CAST([] AS VARCHAR[]) END) AS month
        FROM pricing)) o
JOIN fee_terms f ON f.house_id = o.house_id
LEFT JOIN (SELECT house_id, max(house_name) AS house_name FROM settled_bids GROUP BY house_id) n ON n.house_id = o.house_id
WHERE NOT EXISTS (SELECT 1 FROM monthly_turnover t WHERE t.house_id = o.house_id AND t.month = o.month)
