-- Alert lines with their typed row and first bad field.
SELECT
    *,
    9 AS width,
    {
        alert_id: texts[1],
        node_id: texts[2],
        alert_type: texts[3],
        severity: texts[4],
        alert_timestamp: times[5],
        resolution_timestamp: times[6],
        is_resolved: flags[7],
        affected_mw: TRY_CAST(numerals[8] AS DECIMAL(10, 2)),
        resolution_action: texts[9]
    } AS typed,
    $first_bad_field AS first_bad
FROM $delivered_fields
WHERE source_table = 'alert_lines'
