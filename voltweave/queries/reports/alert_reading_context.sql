WITH sensed AS (
    SELECT *
    FROM power_readings
    QUALIFY row_number() OVER (PARTITION BY node_id, reading_timestamp ORDER BY reading_id DESC) = 1
),
matched AS (
    SELECT alert_id, reading_id, reading_timestamp, voltage_kv, frequency_hz, outage_flag
    FROM alert_history AS a
    ASOF JOIN sensed AS r ON a.node_id = r.node_id AND alert_timestamp >= reading_timestamp
    WHERE alert_timestamp <= reading_timestamp + INTERVAL 24 HOUR
)
SELECT alert_id, node_id, alert_timestamp, matched.* EXCLUDE (alert_id)
FROM alert_history
LEFT JOIN matched USING (alert_id)
