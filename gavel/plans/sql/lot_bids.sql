-- needs: lot_results_extract, clean_tracked_bids
SELECT l.house_id, coalesce(b.house_name, h.house_name) AS house_name, l.auction_id, l.end_ts, l.month,
  l.lot_id, l.house_category, l.hammer_price, l.opening_price, l.winning_bid_id, l.winner_id,
  l.buyers_premium, l.commission, b.is_client, b.url, b.category_name, b.value, b.amount, b.currency,
  b.source, b.session_id, b.ts
FROM lot_results_extract l
LEFT JOIN clean_tracked_bids b ON b.house_id = l.house_id AND b.lot_id = l.lot_id
LEFT JOIN houses h ON h.house_id = l.house_id
WHERE b.session_id IS NOT NULL OR l.hammer_price IS NOT NULL
