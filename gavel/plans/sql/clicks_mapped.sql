-- needs: house_aliases
-- Referral clicks with the house their program (and URL) maps to.
SELECT e.*,
  CASE
    WHEN (SELECT a.n FROM house_aliases a WHERE a.alias = e.program_id) = 1
      THEN (SELECT min(h.house_id) FROM houses h WHERE h.program_alias = e.program_id)
    WHEN (SELECT a.n FROM house_aliases a WHERE a.alias = e.program_id) > 1
      THEN (SELECT arg_max(h.house_id, length(h.site_url)) FROM houses h
            WHERE h.program_alias = e.program_id AND starts_with(e.url, h.site_url))
    ELSE (SELECT min(h.house_id) FROM houses h WHERE CAST(h.house_id AS VARCHAR) = e.program_id)
  END AS house_id
FROM click_events e
