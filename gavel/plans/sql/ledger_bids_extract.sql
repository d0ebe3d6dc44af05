SELECT e.house_id, a.auction_id, a.end_ts, e.lot_id, e.ledger_bid_id, e.user_id, e.amount, e.bid_ts, e.bid_type
FROM entered_bids e
JOIN inventory i ON i.house_id = e.house_id AND i.lot_id = e.lot_id
JOIN auctions a ON a.house_id = i.house_id AND a.auction_id = i.auction_id
WHERE e.bid_ts IS NOT NULL
  AND a.end_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND a.end_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
