-- needs: catalog_rows
SELECT DISTINCT listing_id, title, lot_ref, url, house_id, category_id, category_name, created, updated
FROM catalog_rows
