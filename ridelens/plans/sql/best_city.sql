-- The city with the highest total revenue.
-- needs: city_revenue_analysis
SELECT city, total_revenue FROM city_revenue_analysis
ORDER BY total_revenue DESC, city ASC NULLS LAST LIMIT 1
