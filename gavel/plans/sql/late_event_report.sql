SELECT program_id, month, count(*) AS events, count(*) FILTER (WHERE late_s > 86400) AS late_events,
  max(late_s) AS max_lateness_s,
  CAST((2 * 10000 * CAST(count(*) FILTER (WHERE late_s > 86400) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS late_share
FROM (SELECT program_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
        CAST(floor((epoch_us(received_ts) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS late_s
      FROM tracking_events)
GROUP BY program_id, month
