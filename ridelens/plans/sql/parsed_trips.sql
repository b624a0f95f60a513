-- Raw trips with pickup and drop text parsed strictly as yyyy-MM-dd HH:mm:ss.
SELECT
    trip_id, driver_id, rider_id, vendor_id, city, pickup_loc, drop_loc, distance_km,
    CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    num_passengers, rate_code, payment_type,
    CASE WHEN regexp_full_match(drop_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(drop_time, '%Y-%m-%d %H:%M:%S') END AS drop_time,
    fare_amount, driver_tip, toll_amt, mta_tax, total_amount, rating, stored_flag
FROM trip_records
