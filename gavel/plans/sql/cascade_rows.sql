-- needs: match_candidates
SELECT house_id, house_name, auction_id, end_ts, month, lot_id, house_category, hammer_price, opening_price,
  winning_bid_id, winner_id, buyers_premium, commission, is_client, url, category_name, value, amount,
  currency, source, session_id, ts,
  CAST(l_id AS VARCHAR) AS ledger_bid_id, CAST(l_user AS VARCHAR) AS user_id, l_type AS bid_type,
  l_id IS NOT NULL AS has_ledger_match,
  CASE WHEN l_id IS NULL THEN 'unmatched' WHEN gap_s <= 1 THEN 'strict' ELSE 'relaxed' END AS match_type,
  gap_s
FROM match_candidates
