-- needs: bid_events, label_fill
SELECT b.house_id, b.label, b.url, b.ts, f.filled_lot_id
FROM bid_events b
LEFT JOIN label_fill f ON f.house_id = b.house_id AND f.label IS NOT DISTINCT FROM b.label
WHERE b.url_lot_id IS NULL
