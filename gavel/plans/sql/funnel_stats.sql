-- needs: traffic_stats, registrations_by_source, bidder_stats, underbidder_counts, multi_lot_bidders, winner_stats, uplift_by_winner_source
SELECT CAST(p.house_id AS VARCHAR) AS house_id, p.source,
  CAST(CASE WHEN b.house_id IS NOT NULL THEN coalesce(t.clicks, 0) ELSE 0 END AS BIGINT) AS clicks,
  CAST(coalesce(r.registered, 0) AS BIGINT) AS registered,
  CAST(coalesce(b.bidders, 0) AS BIGINT) AS bidders,
  CAST(coalesce(w.winners, 0) AS BIGINT) AS winners,
  CAST(coalesce(b.bids, 0) AS BIGINT) AS bids,
  CAST(coalesce(w.winning_lots, 0) AS BIGINT) AS winning_lots,
  CAST(coalesce(w.winning_value, 0) AS DECIMAL(28,4)) AS winning_value,
  CAST(coalesce(b.bids_per_bidder, 0) AS DECIMAL(18,2)) AS bids_per_bidder,
  CASE WHEN coalesce(w.winners, 0) > 0 THEN
    CAST(CAST((200 * CAST(w.winning_lots AS HUGEINT) + w.winners) // (2 * w.winners) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
  END AS lots_per_winner,
  CAST(CASE WHEN b.house_id IS NOT NULL THEN coalesce(t.lots_with_bids, 0) ELSE 0 END AS BIGINT) AS lots_with_bids,
  CAST(coalesce(u.underbidders, 0) AS BIGINT) AS underbidders,
  CAST(coalesce(m.multi_lot_bidders, 0) AS BIGINT) AS multi_lot_bidders,
  CAST(coalesce(w.buyers_premium, 0) AS DECIMAL(28,2)) AS buyers_premium,
  CAST(coalesce(w.commission, 0) AS DECIMAL(28,2)) AS commission,
  CAST(coalesce(w.total_commission, 0) AS DECIMAL(28,2)) AS total_commission,
  CAST(coalesce(x.uplift, 0) AS DECIMAL(28,4)) AS uplift,
  CAST(coalesce(w.winning_value_eur, 0) AS DECIMAL(28,4)) AS winning_value_eur,
  CAST(coalesce(w.total_commission_eur, 0) AS DECIMAL(28,4)) AS total_commission_eur,
  CAST(coalesce(x.uplift_eur, 0) AS DECIMAL(28,4)) AS uplift_eur
FROM (SELECT house_id, source FROM bidder_stats
      UNION SELECT house_id, source FROM winner_stats
      UNION SELECT house_id, source FROM registrations_by_source) p
LEFT JOIN bidder_stats b ON b.house_id = p.house_id AND b.source = p.source
LEFT JOIN traffic_stats t ON t.house_id = p.house_id
LEFT JOIN registrations_by_source r ON r.house_id = p.house_id AND r.source = p.source
LEFT JOIN underbidder_counts u ON u.house_id = p.house_id AND u.source = p.source
LEFT JOIN multi_lot_bidders m ON m.house_id = p.house_id AND m.source = p.source
LEFT JOIN winner_stats w ON w.house_id = p.house_id AND w.source = p.source
LEFT JOIN uplift_by_winner_source x ON x.house_id = p.house_id AND x.source = p.source
