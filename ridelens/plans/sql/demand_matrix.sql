-- Trip counts by hour and time-of-day band.
-- needs: peak_hours_analysis
SELECT hour,
    CAST(sum(CASE WHEN time_of_day = 'Morning' THEN trip_count END) AS BIGINT) AS Morning,
    CAST(sum(CASE WHEN time_of_day = 'Afternoon' THEN trip_count END) AS BIGINT) AS Afternoon,
    CAST(sum(CASE WHEN time_of_day = 'Evening' THEN trip_count END) AS BIGINT) AS Evening,
    CAST(sum(CASE WHEN time_of_day = 'Night' THEN trip_count END) AS BIGINT) AS Night
FROM peak_hours_analysis GROUP BY hour ORDER BY hour
