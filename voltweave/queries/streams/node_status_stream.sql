SELECT
    node_id,
    reading_id,
    reading_timestamp,
    consumption_mwh::DOUBLE AS consumption_mwh,
    frequency_hz::DOUBLE AS frequency_hz,
    CASE
        WHEN outage_flag THEN 'Outage'
        WHEN m.frequency_hz NOT BETWEEN 49.8 AND 50.2 THEN 'Frequency Deviation'
        ELSE 'Normal'
    END AS status,
    count(*) OVER (PARTITION BY node_id) AS message_count
FROM $decoded_messages AS m
WHERE node_id IS NOT NULL AND reading_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY node_id ORDER BY reading_timestamp DESC, event_time DESC, message_id DESC
) = 1
