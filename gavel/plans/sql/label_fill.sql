-- needs: bid_events
SELECT house_id, label, min(url_lot_id) AS filled_lot_id
FROM bid_events WHERE url_lot_id IS NOT NULL
GROUP BY house_id, label
