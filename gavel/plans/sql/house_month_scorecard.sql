-- needs: monthly_clicks, registrations_extract, tracked_bids_extract, ledger_bids_extract, lot_results_extract, eur_conversion
SELECT house_id, month,
  CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(registrations, 0) AS BIGINT) AS registrations,
  CAST(coalesce(tracked_bids, 0) AS BIGINT) AS tracked_bids, CAST(coalesce(ledger_bids, 0) AS BIGINT) AS ledger_bids,
  CAST(coalesce(lots_sold, 0) AS BIGINT) AS lots_sold, CAST(coalesce(hammer_eur, 0) AS DECIMAL(28,4)) AS hammer_eur
FROM (SELECT house_id, month, clicks FROM monthly_clicks) c
FULL JOIN (SELECT house_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS registrations
           FROM registrations_extract GROUP BY 1, 2) r USING (house_id, month)
FULL JOIN (SELECT house_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS tracked_bids
           FROM tracked_bids_extract GROUP BY 1, 2) t USING (house_id, month)
FULL JOIN (SELECT house_id, strftime(bid_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS ledger_bids
           FROM ledger_bids_extract GROUP BY 1, 2) l USING (house_id, month)
FULL JOIN (SELECT s.house_id, s.month, count(*) AS lots_sold, sum(e.hammer_eur) AS hammer_eur
           FROM lot_results_extract s LEFT JOIN eur_conversion e ON e.house_id = s.house_id AND e.lot_id = s.lot_id
           WHERE s.hammer_price IS NOT NULL GROUP BY 1, 2) s USING (house_id, month)
WHERE month BETWEEN '2025-01' AND '2025-12'
  AND (coalesce(clicks, 0) <> 0 OR coalesce(registrations, 0) <> 0 OR coalesce(tracked_bids, 0) <> 0
       OR coalesce(ledger_bids, 0) <> 0 OR coalesce(lots_sold, 0) <> 0 OR coalesce(hammer_eur, 0) <> 0)
