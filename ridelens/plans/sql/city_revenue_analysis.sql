-- Revenue, trips and distance per city, largest revenue first.
-- needs: trip_units
SELECT
    city,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_revenue_per_trip,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + count(km_u) * 1000000) // (2 * count(km_u) * 1000000)) AS DOUBLE) / 100 AS avg_distance_km,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_distance_km
FROM trip_units
GROUP BY city
ORDER BY total_revenue DESC, city ASC NULLS LAST
