SELECT * REPLACE (
    CASE WHEN reading_id NOT IN ('', 'NULL', 'null') THEN reading_id END AS reading_id,
    CASE WHEN node_id NOT IN ('', 'NULL', 'null') THEN node_id END AS node_id,
    CASE WHEN region NOT IN ('', 'NULL', 'null') THEN region END AS region,
    CASE WHEN node_type NOT IN ('', 'NULL', 'null') THEN node_type END AS node_type
)
FROM landed_readings
