-- needs: attributed_bids
SELECT *,
  CASE WHEN bool_or(coalesce(ledger_bid_id = CAST(winning_bid_id AS VARCHAR), FALSE)) OVER (PARTITION BY house_id, lot_id)
       THEN CASE WHEN coalesce(ledger_bid_id = CAST(winning_bid_id AS VARCHAR), FALSE) THEN 'win' ELSE 'not_win' END
       ELSE CASE WHEN coalesce(amount >= hammer_price, FALSE) THEN 'win' ELSE 'not_win' END
  END AS outcome
FROM attributed_bids
WHERE hammer_price IS NOT NULL
