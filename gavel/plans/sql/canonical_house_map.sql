-- needs: events_mapped
SELECT program_id, house_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM events_mapped
GROUP BY program_id, house_id
