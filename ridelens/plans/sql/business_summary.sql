-- One-row summary of all curated trips.
-- needs: trip_units
SELECT
    CAST(count(*) AS BIGINT) AS total_trips,
    CAST(count(DISTINCT city) AS BIGINT) AS cities_covered,
    CAST(count(DISTINCT driver_id) AS BIGINT) AS total_drivers,
    CAST(count(DISTINCT rider_id) AS BIGINT) AS total_riders,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + count(km_u) * 1000000) // (2 * count(km_u) * 1000000)) AS DOUBLE) / 100 AS avg_distance,
    CAST(sign(sum(secs)) * ((200 * abs(sum(secs)) + 60 * count(secs)) // (120 * count(secs))) AS DOUBLE) / 100 AS avg_duration_min,
    CAST(sign(sum(stars_u)) * ((200 * abs(sum(stars_u)) + count(stars_u) * 1000000) // (2 * count(stars_u) * 1000000)) AS DOUBLE) / 100 AS avg_rating
FROM trip_units
