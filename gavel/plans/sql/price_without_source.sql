-- needs: source_tops
SELECT s.house_id, s.source, count(*) AS lots, count(*) FILTER (WHERE s.added > 0) AS decisive_lots, count(*) FILTER (WHERE s.others IS NULL) AS sole_lots,
  CAST(coalesce(sum(CAST(round(CAST(s.added AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4))), 0) AS DECIMAL(28,4)) AS added_eur,
  CAST(coalesce(sum(CAST(round(CAST(s.reached AS DECIMAL(24,4)) * x.eur_rate, 4) AS DECIMAL(18,4))), 0) AS DECIMAL(28,4)) AS reached_eur
FROM (
  SELECT o.house_id, o.source, m.reached, max(other.own) AS others, greatest(m.reached - coalesce(max(other.own), 0), 0) AS added
  FROM source_tops o
  JOIN (SELECT house_id, lot_id, max(own) AS reached FROM source_tops GROUP BY ALL) m USING (house_id, lot_id)
  LEFT JOIN source_tops other ON other.house_id = o.house_id AND other.lot_id = o.lot_id AND other.source <> o.source
  GROUP BY o.house_id, o.lot_id, o.source, m.reached) s
JOIN houses h ON h.house_id = s.house_id LEFT JOIN fx_rates x ON x.currency = h.currency
GROUP BY ALL
