-- Peak or Off-Peak per hour by a threshold of 500 trips.
-- needs: peak_hours_analysis
SELECT hour, trip_count, CASE WHEN trip_count > 500 THEN 'Peak' ELSE 'Off-Peak' END AS peak_flag
FROM peak_hours_analysis ORDER BY hour
