-- needs: attributed_bids
SELECT house_id, lot_id, max(house_name) AS house_name,
  CAST(coalesce(max(hammer_price_eur), max(amount)) AS DECIMAL(18,4)) AS lot_price
FROM attributed_bids
GROUP BY house_id, lot_id
