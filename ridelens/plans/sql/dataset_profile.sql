-- Profile of raw trips.
-- needs: parsed_trips
SELECT
    CAST(count(*) AS BIGINT) AS total_trips,
    min(pickup_time) AS first_pickup,
    max(pickup_time) AS last_pickup,
    CAST(count(DISTINCT city) AS BIGINT) AS cities,
    CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers,
    CAST(count(DISTINCT rider_id) AS BIGINT) AS riders,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(fare_u)) * ((200 * abs(sum(fare_u)) + count(fare_u) * 1000000) // (2 * count(fare_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + count(km_u) * 1000000) // (2 * count(km_u) * 1000000)) AS DOUBLE) / 100 AS avg_distance
FROM (
    SELECT *,
        CAST(TRY_CAST(total_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS total_u,
        CAST(TRY_CAST(fare_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS fare_u,
        CAST(TRY_CAST(distance_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS km_u
    FROM parsed_trips
)
