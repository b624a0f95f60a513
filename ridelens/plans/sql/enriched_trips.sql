-- Parsed trips with the nine row-wise derived columns.
-- needs: parsed_trips
SELECT
    p.*,
    CAST(year(pickup_time) AS INTEGER) AS pickup_year,
    CAST(month(pickup_time) AS INTEGER) AS pickup_month,
    CAST(day(pickup_time) AS INTEGER) AS pickup_day,
    CAST(hour(pickup_time) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS pickup_dayofweek,
    (epoch(drop_time) - epoch(pickup_time)) / 60.0 AS trip_duration_minutes,
    CASE WHEN distance_km > 0 THEN
        CAST(sign(CAST(TRY_CAST(fare_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
             * ((200 * abs(CAST(TRY_CAST(fare_amount AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
                 + CAST(TRY_CAST(distance_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
                // (2 * CAST(TRY_CAST(distance_km AS DECIMAL(24,6)) * 1000000 AS HUGEINT))) AS DOUBLE) / 100
    ELSE 0.0 END AS fare_per_km,
    CASE WHEN distance_km <= 5 THEN 'Short' WHEN distance_km <= 15 THEN 'Medium'
         WHEN distance_km <= 30 THEN 'Long' ELSE 'Very Long' END AS distance_category,
    CASE WHEN hour(pickup_time) >= 5 AND hour(pickup_time) < 12 THEN 'Morning'
         WHEN hour(pickup_time) >= 12 AND hour(pickup_time) < 17 THEN 'Afternoon'
         WHEN hour(pickup_time) >= 17 AND hour(pickup_time) < 21 THEN 'Evening'
         ELSE 'Night' END AS time_of_day
FROM parsed_trips p
