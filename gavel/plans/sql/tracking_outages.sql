-- needs: events_mapped, ledger_bids_extract
SELECT g.house_id, g.a AS outage_start, g.b AS outage_end, count(*) AS missed_bids, count(DISTINCT l.user_id) AS missed_bidders, count(DISTINCT l.lot_id) AS missed_lots
FROM (
  SELECT house_id, ts AS a, lead(ts) OVER (PARTITION BY house_id ORDER BY ts) AS b
  FROM (SELECT house_id, ts FROM events_mapped WHERE house_id IS NOT NULL AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        UNION ALL SELECT house_id, TIMESTAMPTZ '2025-01-01 00:00:00+00' FROM houses
        UNION ALL SELECT house_id, TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM houses)) g
JOIN ledger_bids_extract l ON l.house_id = g.house_id AND l.bid_ts > g.a AND l.bid_ts < g.b
WHERE epoch_us(g.b) - epoch_us(g.a) > 86400000000
GROUP BY ALL
