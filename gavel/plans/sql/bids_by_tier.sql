-- needs: attributed_bids, lot_price_tiers
SELECT b.house_id, b.lot_id, b.month, b.amount, b.ts, b.user_id, b.match_type, b.attributed_source,
  t.price_tier, t.tier_order, t.tier_range, t.lot_price, t.p50, t.p80
FROM attributed_bids b
LEFT JOIN lot_price_tiers t ON t.house_id = b.house_id AND t.lot_id = b.lot_id
