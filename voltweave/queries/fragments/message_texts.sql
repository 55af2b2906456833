-- Every message with the texts of its body, null where absent or empty.
SELECT
    message_id,
    event_time,
    object IS NOT NULL AS is_object,
    [
        'reading_id', 'node_id', 'timestamp', 'consumption_mwh', 'generation_mwh', 'net_flow_mwh',
        'voltage_kv', 'frequency_hz', 'power_factor', 'temperature_c', 'is_peak_demand',
        'outage_flag'
    ] AS names,
    [nullif(object ->> name, '') FOR name IN names] AS texts
FROM (
    SELECT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN body END AS object
    FROM grid_messages
)
