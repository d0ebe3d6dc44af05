-- needs: cascade_rows
SELECT house_id, lot_id, amount, ts, ledger_bid_id, user_id, bid_type, gap_s
FROM cascade_rows WHERE match_type = 'relaxed'
