-- NULLs per curated column, in column order.
-- needs: curate_trips
SELECT column_name, null_count FROM (
SELECT 0 AS pos, 'trip_id' AS column_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 1 AS pos, 'driver_id' AS column_name, CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 2 AS pos, 'rider_id' AS column_name, CAST(count(*) FILTER (WHERE rider_id IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 3 AS pos, 'vendor_id' AS column_name, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 4 AS pos, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 5 AS pos, 'pickup_loc' AS column_name, CAST(count(*) FILTER (WHERE pickup_loc IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 6 AS pos, 'drop_loc' AS column_name, CAST(count(*) FILTER (WHERE drop_loc IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 7 AS pos, 'distance_km' AS column_name, CAST(count(*) FILTER (WHERE distance_km IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 8 AS pos, 'pickup_time' AS column_name, CAST(count(*) FILTER (WHERE pickup_time IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 9 AS pos, 'num_passengers' AS column_name, CAST(count(*) FILTER (WHERE num_passengers IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 10 AS pos, 'rate_code' AS column_name, CAST(count(*) FILTER (WHERE rate_code IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 11 AS pos, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 12 AS pos, 'drop_time' AS column_name, CAST(count(*) FILTER (WHERE drop_time IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 13 AS pos, 'fare_amount' AS column_name, CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 14 AS pos, 'driver_tip' AS column_name, CAST(count(*) FILTER (WHERE driver_tip IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 15 AS pos, 'toll_amt' AS column_name, CAST(count(*) FILTER (WHERE toll_amt IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 16 AS pos, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE mta_tax IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 17 AS pos, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 18 AS pos, 'rating' AS column_name, CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 19 AS pos, 'stored_flag' AS column_name, CAST(count(*) FILTER (WHERE stored_flag IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 20 AS pos, 'pickup_year' AS column_name, CAST(count(*) FILTER (WHERE pickup_year IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 21 AS pos, 'pickup_month' AS column_name, CAST(count(*) FILTER (WHERE pickup_month IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 22 AS pos, 'pickup_day' AS column_name, CAST(count(*) FILTER (WHERE pickup_day IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 23 AS pos, 'pickup_hour' AS column_name, CAST(count(*) FILTER (WHERE pickup_hour IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 24 AS pos, 'pickup_dayofweek' AS column_name, CAST(count(*) FILTER (WHERE pickup_dayofweek IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 25 AS pos, 'trip_duration_minutes' AS column_name, CAST(count(*) FILTER (WHERE trip_duration_minutes IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 26 AS pos, 'fare_per_km' AS column_name, CAST(count(*) FILTER (WHERE fare_per_km IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 27 AS pos, 'distance_category' AS column_name, CAST(count(*) FILTER (WHERE distance_category IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 28 AS pos, 'time_of_day' AS column_name, CAST(count(*) FILTER (WHERE time_of_day IS NULL) AS BIGINT) AS null_count FROM curate_trips
UNION ALL
SELECT 29 AS pos, 'rating_filled' AS column_name, CAST(count(*) FILTER (WHERE rating_filled IS NULL) AS BIGINT) AS null_count FROM curate_trips
) ORDER BY pos
