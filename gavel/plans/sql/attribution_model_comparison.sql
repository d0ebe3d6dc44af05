-- needs: settled_bids, bid_match_cascade
-- Every win is paired with all its touches.
SELECT house_id, model, source, CAST(sum(credit) AS DOUBLE) AS lots, CAST(coalesce(sum(credit * CAST(eur AS DOUBLE)), 0) AS DOUBLE) AS hammer_eur
FROM (
  SELECT w.house_id, m.model, coalesce(t.source, 'uncertain') AS source, w.hammer_price_eur AS eur,
    CASE m.model
      WHEN 'first' THEN CAST(row_number() OVER (PARTITION BY w.house_id, w.lot_id, m.model ORDER BY t.ts, t.lot_id, t.amount) = 1 AS INT)
      WHEN 'last' THEN CAST(row_number() OVER (PARTITION BY w.house_id, w.lot_id, m.model ORDER BY t.ts DESC, t.lot_id, t.amount) = 1 AS INT)
      ELSE 1.0 / count(*) OVER (PARTITION BY w.house_id, w.lot_id, m.model) END AS credit
  FROM (SELECT s.*, i.lot_end_ts FROM settled_bids s LEFT JOIN (SELECT DISTINCT house_id, lot_id, lot_end_ts FROM inventory) i USING (house_id, lot_id) WHERE s.outcome = 'win') w
  LEFT JOIN bid_match_cascade t ON t.house_id = w.house_id AND t.user_id = w.user_id AND t.source IS NOT NULL
    AND (t.lot_id = w.lot_id OR t.ts <= w.lot_end_ts)
  CROSS JOIN (VALUES ('first'), ('last'), ('linear')) m(model)
  UNION ALL
  SELECT house_id, 'published', coalesce(attributed_source, 'uncertain'), hammer_price_eur, 1 FROM settled_bids WHERE outcome = 'win')
WHERE credit > 0
GROUP BY ALL
