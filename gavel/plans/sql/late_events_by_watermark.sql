-- An event is late when its time is more than a day before the greatest event
-- time among events that arrived strictly earlier.
SELECT program_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(*) AS events,
  count(*) FILTER (WHERE late) AS late_events
FROM (SELECT program_id, ts,
        coalesce(epoch_us(ts) < max(epoch_us(ts)) OVER (ORDER BY epoch_us(received_ts)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400000000, FALSE) AS late
      FROM tracking_events)
GROUP BY 1, 2
