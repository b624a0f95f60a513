-- Frequency of each city value.
-- needs: curate_trips
SELECT city, CAST(count(*) AS BIGINT) AS trip_count
FROM curate_trips GROUP BY city
ORDER BY trip_count DESC, city ASC NULLS LAST
