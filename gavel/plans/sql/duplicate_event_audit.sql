SELECT program_id, sum(copies) AS events, count(*) AS distinct_events, sum(copies) - count(*) AS repeated,
  max(copies) AS max_copies
FROM (SELECT program_id, url, category, action, label, value, currency, source, session_id, ts, count(*) AS copies
      FROM tracking_events GROUP BY ALL)
GROUP BY program_id
