-- Each city's share of all curated trips.
-- needs: city_revenue_analysis
SELECT city, trip_count,
    CAST((20000 * trip_count + sum(trip_count) OVER ()) // (2 * sum(trip_count) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM city_revenue_analysis
ORDER BY total_revenue DESC, city ASC NULLS LAST
