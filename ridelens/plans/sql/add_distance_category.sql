-- Raw trips with their distance band.
SELECT *,
    CASE WHEN distance_km <= 5 THEN 'Short' WHEN distance_km <= 15 THEN 'Medium'
         WHEN distance_km <= 30 THEN 'Long' ELSE 'Very Long' END AS distance_category
FROM trip_records
