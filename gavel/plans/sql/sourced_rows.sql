-- needs: matched_rows, source_inference
SELECT m.* REPLACE (CASE WHEN m.source IS NULL AND m.user_id IS NOT NULL THEN v.inferred_source ELSE m.source END AS source)
FROM matched_rows m
LEFT JOIN source_inference v ON v.user_id = m.user_id
