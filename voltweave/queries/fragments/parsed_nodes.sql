-- Node lines with their typed row and first bad field.
SELECT
    *,
    11 AS width,
    {
        node_id: texts[1],
        node_name: texts[2],
        node_type: texts[3],
        region: texts[4],
        state: texts[5],
        capacity_mw: TRY_CAST(numerals[6] AS DECIMAL(10, 2)),
        is_renewable: flags[7],
        commission_year: TRY_CAST(numerals[8] AS INTEGER),
        maintenance_schedule: texts[9],
        lat: TRY_CAST(numerals[10] AS DECIMAL(10, 6)),
        lon: TRY_CAST(numerals[11] AS DECIMAL(10, 6))
    } AS typed,
    $first_bad_field AS first_bad
FROM $delivered_fields
WHERE source_table = 'node_lines'
