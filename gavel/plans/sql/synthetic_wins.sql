-- needs: synthetic_rows
SELECT house_id, lot_id, amount, ts, user_id, ledger_bid_id, source, attributed_source, match_type, outcome
FROM synthetic_rows
