-- needs: lot_results_extract, catalog_extract
SELECT l.house_id, count(*) AS lots, count(*) FILTER (WHERE coalesce(n.listings, 0) >= 1) AS listed_lots,
  count(*) FILTER (WHERE coalesce(n.listings, 0) >= 2) AS multi_listed_lots,
  CAST(coalesce(max(o.orphans), 0) AS BIGINT) AS unmatched_catalog_rows
FROM lot_results_extract l
LEFT JOIN (SELECT house_id, lot_ref, count(*) AS listings FROM catalog_extract GROUP BY 1, 2) n
  ON n.house_id = l.house_id AND n.lot_ref = CAST(l.lot_id AS VARCHAR)
LEFT JOIN (SELECT c.house_id, count(*) AS orphans FROM catalog_extract c
           WHERE NOT EXISTS (SELECT 1 FROM lot_results_extract x WHERE x.house_id = c.house_id AND CAST(x.lot_id AS VARCHAR) = c.lot_ref)
           GROUP BY c.house_id) o
  ON o.house_id = l.house_id
GROUP BY l.house_id
