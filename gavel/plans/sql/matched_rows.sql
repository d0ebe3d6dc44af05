-- needs: cascade_rows, placeholder_rows
SELECT * EXCLUDE (gap_s) FROM cascade_rows
UNION ALL BY NAME
SELECT * FROM placeholder_rows
