-- Curated trips: valid enriched trips with the rating filled by the mean.
-- needs: enriched_trips, mean_rating
SELECT
    trip_id, driver_id, rider_id, vendor_id, city, pickup_loc, drop_loc, distance_km, pickup_time,
    num_passengers, rate_code, payment_type, drop_time, fare_amount, driver_tip, toll_amt, mta_tax,
    total_amount, rating, stored_flag, pickup_year, pickup_month, pickup_day, pickup_hour,
    pickup_dayofweek, trip_duration_minutes, fare_per_km, distance_category, time_of_day,
    coalesce(rating, (SELECT mean_rating FROM mean_rating)) AS rating_filled
FROM enriched_trips
WHERE fare_amount > 0 AND NOT isnan(fare_amount)
  AND distance_km > 0 AND NOT isnan(distance_km)
  AND total_amount > 0 AND NOT isnan(total_amount)
  AND trip_duration_minutes > 0
