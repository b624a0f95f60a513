-- Mean of all non-NULL ratings of raw trips, rounded half-up to 1 place.
SELECT
    CASE WHEN count(rating) > 0 THEN
        CAST(sign(sum(CAST(CAST(rating AS DECIMAL(24,6)) * 1000000 AS HUGEINT)))
             * ((20 * abs(sum(CAST(CAST(rating AS DECIMAL(24,6)) * 1000000 AS HUGEINT))) + count(rating) * 1000000)
                // (2 * count(rating) * 1000000)) AS DOUBLE) / 10
    END AS mean_rating
FROM trip_records
WHERE NOT isnan(rating)
