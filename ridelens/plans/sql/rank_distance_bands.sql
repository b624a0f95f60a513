-- Distance bands ranked by trips, ties sharing a rank.
-- needs: distance_category_analysis
SELECT distance_category, trip_count,
    CAST(rank() OVER (ORDER BY trip_count DESC) AS INTEGER) AS band_rank
FROM distance_category_analysis
ORDER BY list_position(['Short', 'Medium', 'Long', 'Very Long'], distance_category)
