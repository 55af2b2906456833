-- Every message with its body as a typed row.
SELECT
    *,
    {
        reading_id: texts[1],
        node_id: texts[2],
        reading_timestamp: CASE
            WHEN regexp_full_match(texts[3], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
                AND texts[3] >= '0001'
            THEN TRY_CAST(texts[3] AS TIMESTAMP)
        END,
        consumption_mwh: TRY_CAST(numerals[4] AS DECIMAL(12, 4)),
        generation_mwh: TRY_CAST(numerals[5] AS DECIMAL(12, 4)),
        net_flow_mwh: TRY_CAST(numerals[6] AS DECIMAL(12, 4)),
        voltage_kv: TRY_CAST(numerals[7] AS DECIMAL(8, 3)),
        frequency_hz: TRY_CAST(numerals[8] AS DECIMAL(6, 3)),
        power_factor: TRY_CAST(numerals[9] AS DECIMAL(5, 3)),
        temperature_c: TRY_CAST(numerals[10] AS DECIMAL(6, 2)),
        is_peak_demand: CASE texts[11] WHEN 'True' THEN true WHEN 'False' THEN false END,
        outage_flag: CASE texts[12] WHEN 'True' THEN true WHEN 'False' THEN false END
    } AS typed
FROM (
    SELECT
        *,
        [CASE WHEN regexp_full_match(t, '-?\d+(\.\d+)?') THEN t END FOR t IN texts] AS numerals
    FROM $message_texts
)
