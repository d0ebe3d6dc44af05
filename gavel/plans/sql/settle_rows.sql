-- needs: single_winner_rows
SELECT * REPLACE (CASE WHEN outcome = 'win' THEN hammer_price ELSE amount END AS amount)
FROM single_winner_rows
WHERE NOT (outcome = 'not_win' AND user_id IS NULL AND coalesce(amount > hammer_price, FALSE))
