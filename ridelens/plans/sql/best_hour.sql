-- The pickup hour with the most trips.
-- needs: peak_hours_analysis
SELECT hour, trip_count, hourly_revenue FROM peak_hours_analysis
ORDER BY trip_count DESC, hour ASC LIMIT 1
