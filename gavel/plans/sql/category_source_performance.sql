-- needs: settled_bids
SELECT category, source, count(*) AS lots_won, CAST(sum(hammer_price_eur) AS DECIMAL(28,4)) AS hammer_eur,
  CAST(sum(hammer_price_eur) AS DOUBLE) / NULLIF(count(hammer_price_eur), 0) AS mean_hammer_eur
FROM (SELECT house_id, lot_id,
        CASE WHEN max(house_category) IS NULL OR lower(trim(max(house_category))) = '' THEN 'unknown'
             ELSE lower(trim(max(house_category))) END AS category,
        coalesce(max(attributed_source), 'uncertain') AS source, max(hammer_price_eur) AS hammer_price_eur
      FROM settled_bids WHERE outcome = 'win'
      GROUP BY house_id, lot_id)
GROUP BY category, source
