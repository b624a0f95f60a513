-- Trips and revenue per pickup hour with its time-of-day band.
-- needs: trip_units
SELECT
    pickup_hour AS hour,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS hourly_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CASE WHEN pickup_hour >= 5 AND pickup_hour < 12 THEN 'Morning'
         WHEN pickup_hour >= 12 AND pickup_hour < 17 THEN 'Afternoon'
         WHEN pickup_hour >= 17 AND pickup_hour < 21 THEN 'Evening'
         ELSE 'Night' END AS time_of_day
FROM trip_units
GROUP BY pickup_hour
ORDER BY hour
