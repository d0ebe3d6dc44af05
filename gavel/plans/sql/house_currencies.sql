-- needs: clean_tracked_bids
SELECT DISTINCT house_id, currency FROM clean_tracked_bids WHERE currency IS NOT NULL
