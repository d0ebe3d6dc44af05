-- needs: events_mapped
-- Placed bids with a value, mapped to a house, with URL lot id and parsed amount.
SELECT program_id, house_id,
  TRY_CAST(NULLIF(regexp_extract(split_part(url, '?', 1), '[0-9]+$'), '') AS BIGINT) AS url_lot_id,
  url, label, value,
  CASE WHEN regexp_matches(trim(value), '^-?[0-9]+([.][0-9]+)?$')
       THEN TRY_CAST(round(TRY_CAST(trim(value) AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) END AS amount,
  currency, source, session_id, ts
FROM events_mapped
WHERE category = 'bid' AND action = 'placed'
  AND ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND value IS NOT NULL AND trim(value) <> '' AND house_id IS NOT NULL
