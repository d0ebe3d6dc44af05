-- needs: settle_rows
SELECT house_id, lot_id, amount, ts, user_id, ledger_bid_id, match_type, outcome FROM settle_rows
