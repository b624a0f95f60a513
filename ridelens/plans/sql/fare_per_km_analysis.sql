-- Mean, least and greatest fare per km per city over positive ratios.
-- needs: trip_units
SELECT
    city,
    CAST(sign(sum(fpk_u)) * ((200 * abs(sum(fpk_u)) + count(fpk_u) * 1000000) // (2 * count(fpk_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare_per_km,
    min(fare_per_km) AS min_fare_per_km,
    max(fare_per_km) AS max_fare_per_km,
    CAST(count(*) AS BIGINT) AS trip_count
FROM trip_units
WHERE fare_per_km > 0
GROUP BY city
ORDER BY avg_fare_per_km DESC, city ASC NULLS LAST
