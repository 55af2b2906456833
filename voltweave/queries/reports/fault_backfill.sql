SELECT
    node_id,
    reading_id,
    reading_timestamp,
    outage_flag,
    frequency_hz::DOUBLE AS frequency_hz,
    voltage_kv::DOUBLE AS voltage_kv,
    consumption_mwh::DOUBLE AS consumption_mwh,
    if(outage_flag, 'Outage', 'Frequency Deviation') AS alert_type
FROM $archived_readings AS r
WHERE outage_flag OR r.frequency_hz NOT BETWEEN 49.8 AND 50.2
