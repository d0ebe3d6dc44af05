-- needs: lot_results_extract, catalog_extract, clicks_mapped, events_mapped, ledger_bids_extract, eur_conversion
SELECT l.house_id, l.lot_id, l.month, l.house_category,
  EXISTS (SELECT 1 FROM catalog_extract c WHERE c.house_id = l.house_id AND c.lot_ref = CAST(l.lot_id AS VARCHAR)) AS listed,
  coalesce(t.clicks, 0) AS clicks, coalesce(t.views, 0) AS views, coalesce(t.visitors, 0) AS visitors,
  coalesce(b.bids, 0) AS bids, coalesce(b.bidders, 0) AS bidders, e.hammer_eur
FROM lot_results_extract l
LEFT JOIN (
  SELECT house_id, TRY_CAST(regexp_extract(split_part(url, '?', 1), '[0-9]+$') AS BIGINT) AS lot_id,
    count(*) FILTER (WHERE click) AS clicks, count(*) FILTER (WHERE NOT click) AS views, count(DISTINCT session_id) AS visitors
  FROM (SELECT house_id, url, session_id, true AS click FROM clicks_mapped
        UNION ALL SELECT house_id, url, session_id, false FROM events_mapped WHERE category = 'lot' AND action = 'view')
  GROUP BY ALL) t ON t.house_id = l.house_id AND t.lot_id = l.lot_id
LEFT JOIN (SELECT house_id, lot_id, count(*) AS bids, count(DISTINCT user_id) AS bidders FROM ledger_bids_extract GROUP BY ALL) b
  ON b.house_id = l.house_id AND b.lot_id = l.lot_id
LEFT JOIN eur_conversion e ON e.house_id = l.house_id AND e.lot_id = l.lot_id
