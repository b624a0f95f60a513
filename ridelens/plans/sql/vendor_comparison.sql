-- Trips, revenue, mean total, rating and distance per vendor.
-- needs: trip_units
SELECT
    vendor_id,
    CASE vendor_id WHEN 1 THEN 'TaxiTech Inc.' WHEN 2 THEN 'DataCollectors Inc.' END AS vendor_name,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue,
    CAST(sign(sum(total_u)) * ((200 * abs(sum(total_u)) + count(total_u) * 1000000) // (2 * count(total_u) * 1000000)) AS DOUBLE) / 100 AS avg_fare,
    CAST(sign(sum(stars_u)) * ((200 * abs(sum(stars_u)) + count(stars_u) * 1000000) // (2 * count(stars_u) * 1000000)) AS DOUBLE) / 100 AS avg_rating,
    CAST(sign(sum(km_u)) * ((200 * abs(sum(km_u)) + count(km_u) * 1000000) // (2 * count(km_u) * 1000000)) AS DOUBLE) / 100 AS avg_distance
FROM trip_units
GROUP BY vendor_id
ORDER BY vendor_id ASC NULLS LAST
