-- needs: placeholder_rows
SELECT house_id, lot_id, month, amount, currency, source, session_id, ts, ledger_bid_id, user_id, bid_type,
  is_client, has_ledger_match, match_type
FROM placeholder_rows
