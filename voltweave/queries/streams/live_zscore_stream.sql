WITH baselines AS (
    SELECT node_id, avg(consumption_mwh) AS node_mean, stddev_samp(consumption_mwh) AS node_std
    FROM $archived_readings
    GROUP BY node_id
    HAVING count(DISTINCT consumption_mwh) > 1
)
SELECT
    message_id,
    event_time,
    node_id,
    consumption_mwh::DOUBLE AS consumption_mwh,
    node_mean,
    node_std,
    (consumption_mwh - node_mean) / node_std AS z_score
FROM $decoded_messages
JOIN baselines USING (node_id)
WHERE abs(z_score) > 3
