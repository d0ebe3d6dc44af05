-- needs: monthly_clicks
SELECT house_id, month, clicks FROM monthly_clicks
