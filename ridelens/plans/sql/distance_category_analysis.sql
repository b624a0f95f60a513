-- Trips, distance, fare, duration and revenue per distance band.
-- needs: trip_units
SELECT
    distance_category,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + count(km_u) * 1000000) // (2 * count(km_u) * 1000000)) AS DOUBLE) / 100 AS avg_distance,
    CAST(sign(sum(fare_u)) * ((200 * abs(sum(fare_u)) + count(fare_u) * 1000000) // (2 * count(fare_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(sign(sum(secs)) * ((200 * abs(sum(secs)) + 60 * count(secs)) // (120 * count(secs))) AS DOUBLE) / 100 AS avg_duration_min,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue
FROM trip_units
GROUP BY distance_category
ORDER BY list_position(['Short', 'Medium', 'Long', 'Very Long'], distance_category)
