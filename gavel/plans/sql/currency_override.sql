-- needs: tracked_bids_extract
SELECT house_id, currency, count(*) AS bids, CAST(sum(amount) AS DECIMAL(28,4)) AS amount_sum
FROM tracked_bids_extract
GROUP BY house_id, currency
