-- Reading lines with their typed row and first bad field.
SELECT
    *,
    12 AS width,
    {
        reading_id: texts[1],
        node_id: texts[2],
        reading_timestamp: times[3],
        consumption_mwh: TRY_CAST(numerals[4] AS DECIMAL(12, 4)),
        generation_mwh: TRY_CAST(numerals[5] AS DECIMAL(12, 4)),
        net_flow_mwh: TRY_CAST(numerals[6] AS DECIMAL(12, 4)),
        voltage_kv: TRY_CAST(numerals[7] AS DECIMAL(8, 3)),
        frequency_hz: TRY_CAST(numerals[8] AS DECIMAL(6, 3)),
        power_factor: TRY_CAST(numerals[9] AS DECIMAL(5, 3)),
        temperature_c: TRY_CAST(numerals[10] AS DECIMAL(6, 2)),
        is_peak_demand: flags[11],
        outage_flag: flags[12]
    } AS typed,
    $first_bad_field AS first_bad
FROM $delivered_fields
WHERE source_table = 'reading_lines'
