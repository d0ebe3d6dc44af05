-- needs: clicks_mapped, tracked_bids_extract
SELECT c.house_id, c.month, count(*) AS clicked_sessions,
  count(*) FILTER (WHERE b.last_bid_ts >= c.first_click_ts) AS bidding_sessions,
  CAST((2 * 10000 * CAST(count(*) FILTER (WHERE b.last_bid_ts >= c.first_click_ts) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS conversion
FROM (SELECT house_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, session_id, min(ts) AS first_click_ts
      FROM clicks_mapped
      WHERE house_id IS NOT NULL AND session_id IS NOT NULL
        AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      GROUP BY 1, 2, 3) c
LEFT JOIN (SELECT house_id, session_id, max(ts) AS last_bid_ts FROM tracked_bids_extract
           WHERE session_id IS NOT NULL GROUP BY 1, 2) b
  ON b.house_id = c.house_id AND b.session_id = c.session_id
GROUP BY c.house_id, c.month
