-- Parsed trips with pickup calendar parts.
-- needs: enriched_trips
SELECT trip_id, driver_id, rider_id, vendor_id, city, pickup_loc, drop_loc, distance_km, pickup_time, num_passengers, rate_code, payment_type, drop_time, fare_amount, driver_tip, toll_amt, mta_tax, total_amount, rating, stored_flag, pickup_year, pickup_month, pickup_day, pickup_hour, pickup_dayofweek FROM enriched_trips
