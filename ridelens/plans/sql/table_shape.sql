-- Position, name and type of each curated column with the table's size.
-- needs: curate_trips
SELECT CAST(pos AS INTEGER) AS position, column_name, data_type,
    (SELECT CAST(count(*) AS BIGINT) FROM curate_trips) AS row_count, 30 AS column_count
FROM (VALUES
    (1, 'trip_id', 'string'),
    (2, 'driver_id', 'string'),
    (3, 'rider_id', 'string'),
    (4, 'vendor_id', 'int'),
    (5, 'city', 'string'),
    (6, 'pickup_loc', 'int'),
    (7, 'drop_loc', 'int'),
    (8, 'distance_km', 'double'),
    (9, 'pickup_time', 'timestamp_ntz'),
    (10, 'num_passengers', 'int'),
    (11, 'rate_code', 'int'),
    (12, 'payment_type', 'string'),
    (13, 'drop_time', 'timestamp_ntz'),
    (14, 'fare_amount', 'double'),
    (15, 'driver_tip', 'double'),
    (16, 'toll_amt', 'double'),
    (17, 'mta_tax', 'double'),
    (18, 'total_amount', 'double'),
    (19, 'rating', 'double'),
    (20, 'stored_flag', 'string'),
    (21, 'pickup_year', 'int'),
    (22, 'pickup_month', 'int'),
    (23, 'pickup_day', 'int'),
    (24, 'pickup_hour', 'int'),
    (25, 'pickup_dayofweek', 'int'),
    (26, 'trip_duration_minutes', 'double'),
    (27, 'fare_per_km', 'double'),
    (28, 'distance_category', 'string'),
    (29, 'time_of_day', 'string'),
    (30, 'rating_filled', 'double')
) AS t(pos, column_name, data_type)
ORDER BY position
