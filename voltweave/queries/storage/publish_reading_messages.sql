SELECT
    fields[2] AS partition_key,
    row_number() OVER (PARTITION BY fields[2] ORDER BY file_name, line_no) AS position,
    fields[1] AS reading_id,
    fields[3] AS timestamp_text,
    to_json(map([
        'reading_id', 'node_id', 'timestamp', 'consumption_mwh', 'generation_mwh', 'net_flow_mwh',
        'voltage_kv', 'frequency_hz', 'power_factor', 'temperature_c', 'is_peak_demand',
        'outage_flag'
    ], fields))::VARCHAR AS body
FROM $delivered_fields
WHERE source_table = 'reading_lines' AND len(fields) = 12
