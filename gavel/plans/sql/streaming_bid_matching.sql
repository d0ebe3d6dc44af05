-- needs: bid_match_cascade
SELECT * FROM bid_match_cascade
