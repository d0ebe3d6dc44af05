-- needs: registrations_extract
SELECT house_id, coalesce(source, 'uncertain') AS source, count(*) AS registered
FROM registrations_extract
WHERE strftime(ts AT TIME ZONE 'UTC', '%Y-%m') BETWEEN '2025-01' AND '2025-12'
  AND strftime(ts AT TIME ZONE 'UTC', '%Y-%m') NOT IN ('2025-06', '2025-07')
  AND session_id IS NOT NULL
GROUP BY 1, 2
