-- Windows of distinct events per session, split by gaps over 30 minutes.
SELECT session_id, min(ts) AS window_start, max(ts) + INTERVAL 30 MINUTE AS window_end, count(*) AS events,
  count(*) FILTER (WHERE category = 'bid' AND action = 'placed') AS bid_events,
  count(*) FILTER (WHERE category = 'lot' AND action = 'view') AS view_events,
  count(*) FILTER (WHERE category = 'registration' AND action = 'completed') AS registrations
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY session_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
      FROM (SELECT *, lag(ts) OVER (PARTITION BY session_id ORDER BY ts) AS prev
            FROM (SELECT DISTINCT program_id, url, category, action, label, value, currency, source, session_id, ts
                  FROM tracking_events WHERE session_id IS NOT NULL)))
GROUP BY session_id, w
