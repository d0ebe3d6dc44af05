-- needs: settled_bids
SELECT house_id, lot_id, max(hammer_price) AS hammer_price, max(opening_price) AS opening_price,
  max(currency) AS currency, max(month) AS month,
  first(attributed_source ORDER BY ts ASC NULLS FIRST, amount ASC NULLS FIRST, attributed_source ASC NULLS FIRST) AS first_bid_source,
  CAST(bool_or(coalesce(attributed_source = 'aggregator', FALSE)) AS INTEGER) AS has_focal_bid,
  min(ts) FILTER (WHERE attributed_source = 'aggregator') AS first_focal_ts,
  first(amount ORDER BY ts ASC NULLS FIRST, amount ASC NULLS FIRST) FILTER (WHERE attributed_source = 'aggregator') AS first_focal_amount,
  max(amount) FILTER (WHERE attributed_source = 'aggregator' AND amount <= hammer_price) AS focal_final_bid,
  max(attributed_source) FILTER (WHERE outcome = 'win') AS winner_source
FROM settled_bids
GROUP BY house_id, lot_id
