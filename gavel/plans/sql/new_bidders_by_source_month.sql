-- needs: attributed_bids
SELECT house_id, cohort_month, first_source, count(*) AS new_bidders
FROM (SELECT house_id, user_id,
        first(month ORDER BY ts ASC NULLS LAST, amount ASC NULLS FIRST, ledger_bid_id ASC NULLS FIRST, month ASC NULLS FIRST,
              coalesce(attributed_source, 'uncertain') ASC) AS cohort_month,
        first(coalesce(attributed_source, 'uncertain') ORDER BY ts ASC NULLS LAST, amount ASC NULLS FIRST,
              ledger_bid_id ASC NULLS FIRST, month ASC NULLS FIRST, coalesce(attributed_source, 'uncertain') ASC) AS first_source
      FROM attributed_bids WHERE user_id IS NOT NULL
      GROUP BY house_id, user_id)
GROUP BY 1, 2, 3
