-- The lines of all five deliveries.
SELECT 'node_lines' AS source_table, * FROM node_lines
UNION ALL SELECT 'reading_lines', * FROM reading_lines
UNION ALL SELECT 'alert_lines', * FROM alert_lines
UNION ALL SELECT 'meter_lines', * FROM meter_lines
UNION ALL SELECT 'export_lines', * FROM export_lines
