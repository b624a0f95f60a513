-- Trips, mean fare and revenue per tariff code with its name.
-- needs: trip_units
SELECT
    rate_code,
    CASE rate_code WHEN 1 THEN 'Standard' WHEN 2 THEN 'Airport' WHEN 3 THEN 'Connaught Place'
        WHEN 4 THEN 'Noida' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Pooled Ride' END AS rate_type,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(fare_u)) * ((200 * abs(sum(fare_u)) + count(fare_u) * 1000000) // (2 * count(fare_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue
FROM trip_units
GROUP BY rate_code
ORDER BY trip_count DESC, rate_code ASC NULLS LAST
