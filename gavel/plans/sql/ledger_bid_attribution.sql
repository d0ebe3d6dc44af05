-- needs: ledger_bids_extract, bid_match_cascade, source_inference
SELECT *, CASE WHEN first_value(source) OVER (PARTITION BY house_id, lot_id, user_id ORDER BY bid_ts, amount, ledger_bid_id) = 'aggregator'
  THEN 'aggregator' ELSE source END AS attributed_source
FROM (
  SELECT b.house_id, b.ledger_bid_id, b.lot_id, b.user_id, b.amount, b.bid_ts,
    coalesce(t.source, i.inferred_source, 'uncertain') AS source,
    CASE WHEN t.source IS NOT NULL THEN 'tracked' WHEN i.inferred_source IS NOT NULL THEN 'inferred' ELSE 'none' END AS source_method
  FROM ledger_bids_extract b
  LEFT JOIN bid_match_cascade t ON t.house_id = b.house_id AND t.ledger_bid_id = CAST(b.ledger_bid_id AS VARCHAR)
  LEFT JOIN source_inference i ON i.user_id = CAST(b.user_id AS VARCHAR))
