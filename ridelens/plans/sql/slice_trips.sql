-- Curated trips in the example dashboard slice.
-- needs: curate_trips
SELECT *
FROM curate_trips
WHERE pickup_time >= TIMESTAMP '2024-03-01 00:00:00'
  AND pickup_time < TIMESTAMP '2024-04-01 00:00:00'
  AND city IN ('Kestrel Bay', 'Oakhollow')
  AND payment_type IN ('Cash', 'UPI')
  AND distance_category = 'Medium'
