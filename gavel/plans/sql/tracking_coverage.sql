-- needs: ledger_bids_extract, cascade_rows
SELECT house_id, month, count(*) AS ledger_bids, count(*) FILTER (WHERE tracked) AS tracked_bids,
  CAST((2 * 10000 * CAST(count(*) FILTER (WHERE tracked) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS coverage
FROM (SELECT l.house_id, strftime(l.bid_ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
        EXISTS (SELECT 1 FROM cascade_rows c WHERE c.match_type IN ('strict', 'relaxed')
                AND c.house_id = l.house_id AND c.ledger_bid_id = CAST(l.ledger_bid_id AS VARCHAR)) AS tracked
      FROM ledger_bids_extract l)
GROUP BY house_id, month
