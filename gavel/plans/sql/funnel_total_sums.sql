-- needs: funnel_stats
-- Total rows: per house (clicks and lots with bids take the greatest value),
-- per source and overall (everything summed, repeats included).
SELECT house_id, 'Total' AS source, max(clicks) AS clicks, sum(registered) AS registered, sum(bidders) AS bidders,
  sum(winners) AS winners, sum(bids) AS bids, sum(winning_lots) AS winning_lots, sum(winning_value) AS winning_value,
  max(lots_with_bids) AS lots_with_bids, sum(underbidders) AS underbidders, sum(multi_lot_bidders) AS multi_lot_bidders,
  sum(buyers_premium) AS buyers_premium, sum(commission) AS commission, sum(total_commission) AS total_commission,
  sum(uplift) AS uplift, sum(winning_value_eur) AS winning_value_eur, sum(total_commission_eur) AS total_commission_eur,
  sum(uplift_eur) AS uplift_eur
FROM funnel_stats GROUP BY house_id
UNION ALL
SELECT 'Total' AS house_id, source, sum(clicks), sum(registered), sum(bidders), sum(winners), sum(bids),
  sum(winning_lots), sum(winning_value), sum(lots_with_bids), sum(underbidders), sum(multi_lot_bidders),
  sum(buyers_premium), sum(commission), sum(total_commission), sum(uplift), sum(winning_value_eur),
  sum(total_commission_eur), sum(uplift_eur)
FROM funnel_stats GROUP BY source
UNION ALL
SELECT 'Total', 'Total', sum(clicks), sum(registered), sum(bidders), sum(winners), sum(bids),
  sum(winning_lots), sum(winning_value), sum(lots_with_bids), sum(underbidders), sum(multi_lot_bidders),
  sum(buyers_premium), sum(commission), sum(total_commission), sum(uplift), sum(winning_value_eur),
  sum(total_commission_eur), sum(uplift_eur)
FROM funnel_stats
