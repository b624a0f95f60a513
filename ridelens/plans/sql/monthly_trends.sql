-- Trips, revenue, mean total and distinct drivers and riders per month.
-- needs: trip_units
SELECT
    pickup_month AS month,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS monthly_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(count(DISTINCT driver_id) AS BIGINT) AS active_drivers,
    CAST(count(DISTINCT rider_id) AS BIGINT) AS active_riders
FROM trip_units
GROUP BY pickup_month
ORDER BY month
