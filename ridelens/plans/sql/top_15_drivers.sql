-- The 15 drivers with the highest total revenue.
-- needs: trip_units
SELECT
    driver_id,
    CAST(count(*) AS BIGINT) AS total_trips,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_revenue_per_trip,
    CAST(sign(sum(stars_u)) * ((200 * abs(sum(stars_u)) + count(stars_u) * 1000000) // (2 * count(stars_u) * 1000000)) AS DOUBLE) / 100 AS avg_rating,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_distance_km
FROM trip_units
GROUP BY driver_id
ORDER BY total_revenue DESC, driver_id ASC NULLS LAST
LIMIT 15
