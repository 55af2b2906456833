SELECT
    source_table,
    file_name,
    line_no,
    line_text,
    CASE
        WHEN len(fields) <> width THEN 'field_count'
        WHEN texts[1] IS NULL THEN 'missing_id'
        WHEN first_bad IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE reason WHEN 'missing_id' THEN 1 WHEN 'bad_value' THEN first_bad END::INTEGER
        AS field_position
FROM (
    SELECT * EXCLUDE (typed) FROM $parsed_nodes
    UNION ALL SELECT * EXCLUDE (typed) FROM $parsed_readings
    UNION ALL SELECT * EXCLUDE (typed) FROM $parsed_alerts
)
WHERE reason IS NOT NULL
