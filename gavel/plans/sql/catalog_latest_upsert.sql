-- needs: catalog_rows
SELECT listing_id, title, lot_ref, url, house_id, category_id, category_name, created, updated
FROM (SELECT *, row_number() OVER (PARTITION BY house_id, lot_ref
        ORDER BY updated DESC, (store = 'live') DESC, listing_id DESC) AS rn
      FROM catalog_rows)
WHERE rn = 1
