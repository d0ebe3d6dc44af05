-- needs: events_mapped, bid_events, label_fill, lot_results_extract
SELECT program_id, url, value, ts, reason FROM (
  SELECT program_id, url, value, ts,
    CASE WHEN house_id IS NULL THEN 'no_house' ELSE 'no_value' END AS reason
  FROM events_mapped
  WHERE category = 'bid' AND action = 'placed'
    AND ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND (house_id IS NULL OR value IS NULL OR trim(value) = '')
  UNION ALL
  SELECT b.program_id, b.url, b.value, b.ts,
    CASE WHEN b.amount IS NULL THEN 'bad_amount'
         WHEN coalesce(b.url_lot_id, f.filled_lot_id) IS NULL THEN 'no_lot'
         WHEN NOT EXISTS (SELECT 1 FROM lot_results_extract l WHERE l.house_id = b.house_id
                          AND l.lot_id = coalesce(b.url_lot_id, f.filled_lot_id)) THEN 'unknown_lot' END AS reason
  FROM bid_events b
  LEFT JOIN label_fill f ON b.url_lot_id IS NULL AND f.house_id = b.house_id AND f.label IS NOT DISTINCT FROM b.label)
WHERE reason IS NOT NULL
