-- Each distance band's share of all curated trips.
-- needs: distance_category_analysis
SELECT distance_category, trip_count,
    CAST((20000 * trip_count + sum(trip_count) OVER ()) // (2 * sum(trip_count) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM distance_category_analysis
ORDER BY list_position(['Short', 'Medium', 'Long', 'Very Long'], distance_category)
