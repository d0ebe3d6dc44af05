-- needs: settle_rows
SELECT r.* EXCLUDE (rn, has_win, top_amount, non_focal, any_focal) REPLACE (
    r.hammer_price AS amount,
    CAST(r.winning_bid_id AS VARCHAR) AS ledger_bid_id,
    CAST(r.winner_id AS VARCHAR) AS user_id,
    CAST(NULL AS VARCHAR) AS bid_type,
    FALSE AS has_ledger_match,
    'synthetic' AS match_type,
    coalesce(r.non_focal, CASE WHEN r.any_focal THEN 'aggregator' END) AS attributed_source,
    'win' AS outcome)
FROM (
  SELECT s.*,
    row_number() OVER (PARTITION BY s.house_id, s.lot_id ORDER BY s.amount DESC NULLS LAST, s.ts ASC NULLS FIRST,
      s.ledger_bid_id ASC NULLS FIRST, s.hammer_price_eur ASC NULLS FIRST, s.is_client ASC NULLS FIRST,
      s.url ASC NULLS FIRST, s.category_name ASC NULLS FIRST, s.currency ASC NULLS FIRST,
      s.source ASC NULLS FIRST, s.session_id ASC NULLS FIRST) AS rn,
    bool_or(s.outcome = 'win') OVER (PARTITION BY s.house_id, s.lot_id) AS has_win,
    max(s.amount) OVER (PARTITION BY s.house_id, s.lot_id) AS top_amount,
    max(CASE WHEN s.attributed_source <> 'aggregator' THEN s.attributed_source END) OVER (PARTITION BY s.house_id, s.lot_id) AS non_focal,
    bool_or(coalesce(s.attributed_source = 'aggregator', FALSE)) OVER (PARTITION BY s.house_id, s.lot_id) AS any_focal
  FROM settle_rows s) r
WHERE r.rn = 1 AND NOT r.has_win AND r.top_amount IS NOT NULL AND r.top_amount < r.hammer_price
