-- needs: sourced_rows
SELECT *,
  CASE
    WHEN user_id IS NULL THEN source
    WHEN first_value(source) OVER (PARTITION BY lot_id, user_id
           ORDER BY ts ASC NULLS FIRST, house_id ASC, amount ASC NULLS FIRST, source ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) = 'aggregator' THEN 'aggregator'
    ELSE source
  END AS attributed_source
FROM sourced_rows
