-- needs: lot_uplift
SELECT house_id, coalesce(winner_source, 'uncertain') AS source,
  CAST(sum(uplift) AS DECIMAL(28,4)) AS uplift, CAST(sum(uplift_eur) AS DECIMAL(28,4)) AS uplift_eur
FROM lot_uplift
WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07') AND uplift IS NOT NULL
GROUP BY 1, 2
