SELECT
    source_table,
    if(texts[1] IS NULL, 'null_key', 'duplicate_key') AS violation,
    texts[1] AS key_value,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count
FROM $delivered_fields
WHERE (source_table, len(fields)) IN (('node_lines', 11), ('reading_lines', 12), ('alert_lines', 9))
GROUP BY source_table, violation, key_value
HAVING key_value IS NULL OR count(*) > 1
