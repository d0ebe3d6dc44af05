SELECT program_id, url, category, action, label, value, currency, source, session_id, ts,
  min(received_ts) AS received_ts
FROM tracking_events
GROUP BY ALL
