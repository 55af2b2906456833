SELECT 'grid_nodes' AS table_name, count(*) AS row_count FROM grid_nodes
UNION ALL SELECT 'power_readings', count(*) FROM power_readings
UNION ALL SELECT 'landed_readings', count(*) FROM landed_readings
UNION ALL SELECT 'alert_history', count(*) FROM alert_history
