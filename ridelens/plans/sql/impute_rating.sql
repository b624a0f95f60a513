-- Raw trips with missing ratings filled by the mean rating.
-- needs: mean_rating
SELECT *, coalesce(rating, (SELECT mean_rating FROM mean_rating)) AS rating_filled
FROM trip_records
