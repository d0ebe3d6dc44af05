-- needs: ledger_bid_attribution, lot_results_extract
-- The highest bid of each source on each sold lot, up to the hammer price.
SELECT b.house_id, b.lot_id, b.attributed_source AS source, max(b.amount) AS own
FROM ledger_bid_attribution b JOIN lot_results_extract l ON l.house_id = b.house_id AND l.lot_id = b.lot_id
WHERE b.amount > 0 AND b.amount <= l.hammer_price
GROUP BY ALL
