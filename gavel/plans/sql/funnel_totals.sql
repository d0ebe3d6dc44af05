-- needs: funnel_stats, funnel_total_sums
SELECT * FROM funnel_stats
UNION ALL BY NAME
SELECT house_id, source, CAST(clicks AS BIGINT) AS clicks, CAST(registered AS BIGINT) AS registered,
  CAST(bidders AS BIGINT) AS bidders, CAST(winners AS BIGINT) AS winners, CAST(bids AS BIGINT) AS bids,
  CAST(winning_lots AS BIGINT) AS winning_lots, CAST(winning_value AS DECIMAL(28,4)) AS winning_value,
  CASE WHEN bidders = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE
    CAST(CAST((200 * CAST(bids AS HUGEINT) + bidders) // (2 * bidders) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS bids_per_bidder,
  CASE WHEN winners > 0 THEN
    CAST(CAST((200 * CAST(winning_lots AS HUGEINT) + winners) // (2 * winners) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS lots_per_winner,
  CAST(lots_with_bids AS BIGINT) AS lots_with_bids, CAST(underbidders AS BIGINT) AS underbidders,
  CAST(multi_lot_bidders AS BIGINT) AS multi_lot_bidders, CAST(buyers_premium AS DECIMAL(28,2)) AS buyers_premium,
  CAST(commission AS DECIMAL(28,2)) AS commission, CAST(total_commission AS DECIMAL(28,2)) AS total_commission,
  CAST(uplift AS DECIMAL(28,4)) AS uplift, CAST(winning_value_eur AS DECIMAL(28,4)) AS winning_value_eur,
  CAST(total_commission_eur AS DECIMAL(28,4)) AS total_commission_eur, CAST(uplift_eur AS DECIMAL(28,4)) AS uplift_eur
FROM funnel_total_sums
