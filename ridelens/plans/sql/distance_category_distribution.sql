-- Frequency of each distance band.
-- needs: curate_trips
SELECT distance_category, CAST(count(*) AS BIGINT) AS trip_count
FROM curate_trips GROUP BY distance_category
ORDER BY trip_count DESC, list_position(['Short', 'Medium', 'Long', 'Very Long'], distance_category)
