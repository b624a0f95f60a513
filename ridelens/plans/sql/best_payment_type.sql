-- The payment type used for the most trips.
-- needs: payment_type_analysis
SELECT payment_type, trip_count, percentage FROM payment_type_analysis
ORDER BY trip_count DESC, payment_type ASC NULLS LAST LIMIT 1
