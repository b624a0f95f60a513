-- Raw trips with strictly parsed times.
-- needs: parsed_trips
SELECT * FROM parsed_trips
