-- needs: clicks_mapped
SELECT house_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS clicks
FROM clicks_mapped
WHERE house_id IS NOT NULL
  AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1, 2
