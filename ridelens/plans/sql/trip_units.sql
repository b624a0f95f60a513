-- Curated trips with exact integer units: millionths of rupees, km and
-- stars, and whole seconds of duration.
-- needs: curate_trips
SELECT
    *,
    CAST(TRY_CAST(total_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS total_u,
    CAST(TRY_CAST(fare_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS fare_u,
    CAST(TRY_CAST(distance_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS km_u,
    CAST(TRY_CAST(fare_per_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS fpk_u,
    CAST(TRY_CAST(rating_filled AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS stars_u,
    CAST(round(trip_duration_minutes * 60) AS HUGEINT) AS secs
FROM curate_trips
