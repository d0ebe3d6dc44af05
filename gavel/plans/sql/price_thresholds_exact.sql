-- needs: lot_prices
-- Value at 1-based rank ceil(q * N): (N + 1) // 2 for q = 0.5, (4N + 4) // 5 for q = 0.8.
SELECT
  (SELECT lot_price FROM (SELECT lot_price, row_number() OVER (ORDER BY lot_price) AS r
                          FROM lot_prices WHERE lot_price IS NOT NULL)
   WHERE r = (SELECT (count(*) + 1) // 2 FROM lot_prices WHERE lot_price IS NOT NULL)) AS p50,
  (SELECT lot_price FROM (SELECT lot_price, row_number() OVER (ORDER BY lot_price) AS r
                          FROM lot_prices WHERE lot_price IS NOT NULL)
   WHERE r = (SELECT (4 * count(*) + 4) // 5 FROM lot_prices WHERE lot_price IS NOT NULL)) AS p80,
  (SELECT min(lot_price) FROM lot_prices) AS min_price,
  (SELECT max(lot_price) FROM lot_prices) AS max_price
