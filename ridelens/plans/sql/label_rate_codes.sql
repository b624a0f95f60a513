-- Raw trips with the tariff name.
SELECT *,
    CASE rate_code WHEN 1 THEN 'Standard' WHEN 2 THEN 'Airport' WHEN 3 THEN 'Connaught Place'
        WHEN 4 THEN 'Noida' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Pooled Ride' END AS rate_type
FROM trip_records
