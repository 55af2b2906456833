-- The latest landed copy of each reading.
SELECT *
FROM landed_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY event_time DESC) = 1
