-- needs: first_touch_rows, catalog_extract
SELECT f.house_id, f.house_name, f.auction_id, f.end_ts, f.month, f.lot_id, f.house_category, f.hammer_price,
  CAST(round(CAST(f.hammer_price AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4)) AS hammer_price_eur,
  f.opening_price, f.winning_bid_id, f.winner_id, f.buyers_premium, f.commission, f.is_client, f.url,
  c.category_name, f.amount, f.currency, f.source, f.session_id, f.ts, f.ledger_bid_id, f.user_id, f.bid_type,
  f.has_ledger_match, f.match_type, f.attributed_source
FROM first_touch_rows f
LEFT JOIN fx_rates x ON x.currency = f.currency
LEFT JOIN catalog_extract c ON c.house_id = f.house_id AND c.lot_ref = CAST(f.lot_id AS VARCHAR)
