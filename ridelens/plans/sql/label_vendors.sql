-- Raw trips with the vendor name.
SELECT *, CASE vendor_id WHEN 1 THEN 'TaxiTech Inc.' WHEN 2 THEN 'DataCollectors Inc.' END AS vendor_name
FROM trip_records
