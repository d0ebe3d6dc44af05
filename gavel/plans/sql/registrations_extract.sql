-- needs: events_mapped
SELECT house_id, source, session_id, ts
FROM events_mapped
WHERE category = 'registration' AND action = 'completed' AND house_id IS NOT NULL
  AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
