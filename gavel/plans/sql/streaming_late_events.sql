-- needs: late_events_by_watermark
SELECT program_id, day, events, late_events FROM late_events_by_watermark
