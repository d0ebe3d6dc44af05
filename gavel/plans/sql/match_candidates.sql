-- needs: lot_bids, ledger_bids_extract
-- Tracked rows with their best same-amount ledger bid: strict (gap <= 1 s,
-- smallest id as text), else nearest in time (ties by id as text).
SELECT * EXCLUDE (rn) FROM (
  SELECT t.*, e.ledger_bid_id AS l_id, e.user_id AS l_user, e.bid_type AS l_type,
    CAST(abs(epoch(date_trunc('second', t.ts)) - epoch(date_trunc('second', e.bid_ts))) AS BIGINT) AS gap_s,
    row_number() OVER (PARTITION BY t.house_id, t.lot_id, t.amount ORDER BY
      (e.ledger_bid_id IS NULL),
      CASE WHEN abs(epoch(date_trunc('second', t.ts)) - epoch(date_trunc('second', e.bid_ts))) <= 1 THEN 0 ELSE 1 END,
      CASE WHEN abs(epoch(date_trunc('second', t.ts)) - epoch(date_trunc('second', e.bid_ts))) <= 1 THEN 0
           ELSE abs(epoch(date_trunc('second', t.ts)) - epoch(date_trunc('second', e.bid_ts))) END,
      CAST(e.ledger_bid_id AS VARCHAR)) AS rn
  FROM lot_bids t
  LEFT JOIN ledger_bids_extract e ON e.house_id = t.house_id AND e.lot_id = t.lot_id AND e.amount = t.amount
  WHERE t.url IS NOT NULL)
WHERE rn = 1
