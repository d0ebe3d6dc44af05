-- needs: funnel_wide
SELECT house_id, source, metric, value FROM (
  SELECT house_id, source,
    CAST(CASE WHEN source IN ('aggregator', 'Total') THEN clicks END AS DECIMAL(28,4)) AS clicks,
    CAST(registered AS DECIMAL(28,4)) AS registered, CAST(bidders AS DECIMAL(28,4)) AS bidders,
    CAST(winners AS DECIMAL(28,4)) AS winners, CAST(bids AS DECIMAL(28,4)) AS bids,
    CAST(winning_lots AS DECIMAL(28,4)) AS winning_lots, CAST(winning_value AS DECIMAL(28,4)) AS winning_value,
    CAST(bids_per_bidder AS DECIMAL(28,4)) AS bids_per_bidder, CAST(lots_per_winner AS DECIMAL(28,4)) AS lots_per_winner,
    CAST(lots_with_bids AS DECIMAL(28,4)) AS lots_with_bids, CAST(underbidders AS DECIMAL(28,4)) AS underbidders,
    CAST(multi_lot_bidders AS DECIMAL(28,4)) AS multi_lot_bidders, CAST(buyers_premium AS DECIMAL(28,4)) AS buyers_premium,
    CAST(commission AS DECIMAL(28,4)) AS commission, CAST(total_commission AS DECIMAL(28,4)) AS total_commission,
    CAST(uplift AS DECIMAL(28,4)) AS uplift, CAST(winning_value_eur AS DECIMAL(28,4)) AS winning_value_eur,
    CAST(total_commission_eur AS DECIMAL(28,4)) AS total_commission_eur, CAST(uplift_eur AS DECIMAL(28,4)) AS uplift_eur
  FROM funnel_wide)
UNPIVOT INCLUDE NULLS (value FOR metric IN (clicks, registered, bidders, winners, bids, winning_lots, winning_value,
  bids_per_bidder, lots_per_winner, lots_with_bids, underbidders, multi_lot_bidders, buyers_premium, commission,
  total_commission, uplift, winning_value_eur, total_commission_eur, uplift_eur))
