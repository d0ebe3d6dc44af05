-- needs: mark_winner_rows
SELECT * EXCLUDE (cand, rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id, lot_id ORDER BY
      CASE WHEN cand THEN 0 ELSE 1 END, ts ASC NULLS FIRST, user_id ASC NULLS FIRST, ledger_bid_id ASC NULLS FIRST,
      amount ASC NULLS FIRST, currency ASC NULLS FIRST, category_name ASC NULLS FIRST) AS rk
  FROM (SELECT *, outcome = 'win' AND amount IS NOT DISTINCT FROM
          min(CASE WHEN outcome = 'win' THEN amount END) OVER (PARTITION BY house_id, lot_id, user_id) AS cand
        FROM mark_winner_rows))
WHERE outcome <> 'win' OR (cand AND rk = 1)
