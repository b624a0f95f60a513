-- Raw trips with fare per km, half-up to 2 places, 0 without a positive distance.
SELECT *,
    CASE WHEN distance_km > 0 THEN
        CAST(sign(CAST(TRY_CAST(fare_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
             * ((200 * abs(CAST(TRY_CAST(fare_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
                 + CAST(TRY_CAST(distance_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
                // (2 * CAST(TRY_CAST(distance_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT))) AS DOUBLE) / 100
    ELSE 0.0 END AS fare_per_km
FROM trip_records
