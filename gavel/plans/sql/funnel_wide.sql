-- needs: funnel_totals
SELECT * FROM funnel_totals
