-- needs: settled_bids
SELECT house_id, lot_id, amount, outcome, buyers_premium, commission, total_commission, house_commission,
  hammer_price_eur, opening_price_eur, total_commission_eur
FROM settled_bids
