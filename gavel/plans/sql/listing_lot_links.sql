-- needs: catalog_extract, events_mapped
SELECT c.listing_id, c.house_id, c.lot_ref, c.updated, coalesce(e.lot_id, u.lot_id, t.lot_id) AS lot_id,
  CASE WHEN e.lot_id IS NOT NULL THEN 'exact' WHEN u.lot_id IS NOT NULL THEN 'url' WHEN t.lot_id IS NOT NULL THEN 'title' ELSE 'none' END AS link_method
FROM catalog_extract c
LEFT JOIN (SELECT DISTINCT house_id, lot_id FROM inventory) e ON e.house_id = c.house_id AND CAST(e.lot_id AS VARCHAR) = c.lot_ref
LEFT JOIN (SELECT DISTINCT house_id, lot_id FROM inventory) u ON u.house_id = c.house_id
  AND u.lot_id = TRY_CAST(regexp_extract(rtrim(split_part(c.url, '?', 1), '/'), '[0-9]+$') AS BIGINT)
LEFT JOIN (
  SELECT m.house_id, lower(trim(m.label)) AS title, min(i.lot_id) AS lot_id
  FROM events_mapped m JOIN inventory i ON i.house_id = m.house_id
    AND i.lot_id = TRY_CAST(regexp_extract(rtrim(split_part(m.url, '?', 1), '/'), '[0-9]+$') AS BIGINT)
  WHERE m.label IS NOT NULL GROUP BY ALL HAVING count(DISTINCT i.lot_id) = 1) t
  ON t.house_id = c.house_id AND t.title = lower(trim(c.title))
