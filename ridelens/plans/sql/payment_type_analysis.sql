-- Trips, share of trips and revenue per payment type.
-- needs: trip_units
SELECT
    payment_type,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST((20000 * count(*) + (SELECT count(*) FROM trip_units)) // (2 * (SELECT count(*) FROM trip_units)) AS DOUBLE) / 100 AS percentage,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_transaction_value
FROM trip_units
GROUP BY payment_type
ORDER BY trip_count DESC, payment_type ASC NULLS LAST
