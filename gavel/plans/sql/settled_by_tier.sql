-- needs: settled_bids, lot_price_tiers
SELECT s.house_id, s.lot_id, s.month, s.outcome, s.amount, s.opening_price, s.opening_price_eur,
  s.hammer_price_eur, s.attributed_source, t.price_tier, t.tier_order, t.tier_range, t.lot_price, t.p50, t.p80
FROM settled_bids s
LEFT JOIN lot_price_tiers t ON t.house_id = s.house_id AND t.lot_id = s.lot_id
