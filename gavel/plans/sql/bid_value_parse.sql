SELECT value,
  CASE WHEN regexp_matches(trim(value), '^-?[0-9]+([.][0-9]+)?$')
       THEN TRY_CAST(round(TRY_CAST(trim(value) AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) END AS amount,
  count(*) AS events
FROM tracking_events
WHERE category = 'bid'
GROUP BY value
