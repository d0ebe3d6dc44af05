-- Archive and live catalog slices of the measured houses, with the store.
SELECT listing_id, title, regexp_extract(url, '[^/]*$') AS lot_ref, url, house_id, category_id,
  category_name, created, updated, store
FROM listings
WHERE house_id IN (SELECT house_id FROM houses)
  AND ((store = 'archive' AND created >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-31 00:00:00+00')
    OR (store = 'live' AND created >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-12-31 00:00:00+00'))
