-- Export lines with their folder, their typed row and whether they are bad.
SELECT
    *,
    split_part(file_name, '/', 1) AS folder,
    {
        event_time: times[1],
        reading_id: texts[2],
        node_id: texts[3],
        reading_timestamp: times[4],
        consumption_mwh: TRY_CAST(numerals[5] AS DECIMAL(12, 4)),
        generation_mwh: TRY_CAST(numerals[6] AS DECIMAL(12, 4)),
        net_flow_mwh: TRY_CAST(numerals[7] AS DECIMAL(12, 4)),
        voltage_kv: TRY_CAST(numerals[8] AS DECIMAL(8, 3)),
        frequency_hz: TRY_CAST(numerals[9] AS DECIMAL(6, 3)),
        power_factor: TRY_CAST(numerals[10] AS DECIMAL(5, 3)),
        temperature_c: TRY_CAST(numerals[11] AS DECIMAL(6, 2)),
        is_peak_demand: flags[12],
        outage_flag: flags[13],
        region: texts[14],
        node_type: texts[15]
    } AS typed,
    len(fields) <> 15 OR $first_bad_field IS NOT NULL AS is_bad
FROM $delivered_fields
WHERE source_table = 'export_lines'
