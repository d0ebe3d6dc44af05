-- needs: lot_bids, house_currencies
SELECT l.house_id, l.house_name, l.auction_id, l.end_ts, l.month, l.lot_id, l.house_category, l.hammer_price,
  l.opening_price, l.winning_bid_id, l.winner_id, l.buyers_premium, l.commission, TRUE AS is_client, l.url,
  l.category_name, l.value, l.hammer_price AS amount, coalesce(c.currency, 'SEK') AS currency, l.source,
  l.session_id, l.ts, CAST(l.winning_bid_id AS VARCHAR) AS ledger_bid_id, CAST(l.winner_id AS VARCHAR) AS user_id,
  CAST(NULL AS VARCHAR) AS bid_type, FALSE AS has_ledger_match, 'winning' AS match_type
FROM lot_bids l
LEFT JOIN house_currencies c ON c.house_id = l.house_id
WHERE l.url IS NULL
