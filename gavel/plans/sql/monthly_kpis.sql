-- needs: monthly_turnover, lot_uplift, settled_bids, attributed_bids, monthly_clicks, registrations_extract
SELECT t.house_id, t.month,
  CAST(coalesce(u.uplift_eur, 0) AS DECIMAL(28,4)) AS uplift_eur,
  CAST(coalesce(w.focal_turnover_eur, 0) AS DECIMAL(28,4)) AS focal_turnover_eur,
  CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks,
  CAST(coalesce(r.registrations, 0) AS BIGINT) AS registrations,
  CAST(coalesce(b.bidders, 0) AS BIGINT) AS bidders,
  CAST(coalesce(w.winners, 0) AS BIGINT) AS winners
FROM monthly_turnover t
LEFT JOIN (SELECT house_id, month, sum(uplift_eur) AS uplift_eur FROM lot_uplift GROUP BY 1, 2) u
  ON u.house_id = t.house_id AND u.month = t.month
LEFT JOIN (SELECT house_id, month, sum(hammer_price_eur) AS focal_turnover_eur, count(DISTINCT user_id) AS winners
           FROM settled_bids WHERE outcome = 'win' AND attributed_source = 'aggregator' GROUP BY 1, 2) w
  ON w.house_id = t.house_id AND w.month = t.month
LEFT JOIN monthly_clicks c ON c.house_id = t.house_id AND c.month = t.month
LEFT JOIN (SELECT house_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS registrations
           FROM registrations_extract WHERE source = 'aggregator' AND session_id IS NOT NULL GROUP BY 1, 2) r
  ON r.house_id = t.house_id AND r.month = t.month
LEFT JOIN (SELECT house_id, month, count(DISTINCT user_id) AS bidders FROM attributed_bids
           WHERE attributed_source = 'aggregator' GROUP BY 1, 2) b
  ON b.house_id = t.house_id AND b.month = t.month
