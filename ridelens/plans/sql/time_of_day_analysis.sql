-- Trips, revenue, mean total and distance per time-of-day band.
-- needs: trip_units
SELECT
    time_of_day,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + count(km_u) * 1000000) // (2 * count(km_u) * 1000000)) AS DOUBLE) / 100 AS avg_distance
FROM trip_units
GROUP BY time_of_day
ORDER BY list_position(['Morning', 'Afternoon', 'Evening', 'Night'], time_of_day)
