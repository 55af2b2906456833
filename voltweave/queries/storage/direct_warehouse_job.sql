WITH readings AS $loaded_readings,
nodes AS $loaded_nodes
SELECT 'nodes' AS table_name, count(*) AS row_count FROM nodes
UNION ALL
SELECT 'readings', count(*) FROM readings
UNION ALL
SELECT 'alerts', count(*) FROM $loaded_alerts
UNION ALL
SELECT 'hourly_summary', count(*)
FROM (SELECT DISTINCT node_id, date_trunc('hour', reading_timestamp) FROM readings)
UNION ALL
SELECT 'anomalies', count(*) FROM $scored WHERE abs(z) > 3
UNION ALL
SELECT 'generation_trend', count(*)
FROM (
    SELECT DISTINCT region, reading_timestamp::DATE
    FROM readings
    JOIN nodes USING (node_id)
    WHERE reading_timestamp IS NOT NULL
)
