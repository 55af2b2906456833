SELECT source_table, node_id, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT 'power_readings' AS source_table, node_id, reading_timestamp AS seen FROM power_readings
    UNION ALL SELECT 'landed_readings', node_id, reading_timestamp FROM landed_readings
    UNION ALL SELECT 'alert_history', node_id, alert_timestamp FROM alert_history
)
ANTI JOIN grid_nodes USING (node_id)
GROUP BY ALL
