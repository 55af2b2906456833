WITH readings AS $clean_readings,
spikes AS (
    SELECT
        node_id,
        lag(consumption_mwh) OVER (PARTITION BY node_id ORDER BY reading_timestamp, reading_id)
            AS earlier
    FROM readings
    WHERE reading_timestamp IS NOT NULL
    QUALIFY 2 * abs(consumption_mwh - earlier) > abs(earlier)
)
SELECT
    node_id,
    region,
    (SELECT count(*) FROM readings WHERE node_id = n.node_id) AS reading_count,
    (SELECT count(*) FROM readings WHERE node_id = n.node_id AND outage_flag) AS outage_readings,
    (SELECT count(*) FROM $scored WHERE node_id = n.node_id AND abs(z) > 3) AS anomaly_count,
    (SELECT count(*) FROM spikes WHERE node_id = n.node_id) AS spike_count,
    (SELECT avg(consumption_mwh) FROM readings WHERE node_id = n.node_id)
        * 100 / nullif(capacity_mw, 0) AS utilisation_pct,
    (SELECT count(*) FROM alert_history WHERE node_id = n.node_id AND is_resolved IS NOT true)
        AS open_alerts
FROM grid_nodes AS n
