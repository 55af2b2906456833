-- The messages that show an outage or a frequency out of band.
SELECT
    message_id,
    event_time,
    node_id,
    reading_id,
    reading_timestamp,
    outage_flag,
    frequency_hz::DOUBLE AS frequency_hz,
    voltage_kv::DOUBLE AS voltage_kv,
    consumption_mwh::DOUBLE AS consumption_mwh,
    if(outage_flag, 'Outage', 'Frequency Deviation') AS alert_type
FROM $decoded_messages AS m
WHERE outage_flag OR m.frequency_hz NOT BETWEEN 49.8 AND 50.2
