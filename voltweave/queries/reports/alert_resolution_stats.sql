WITH timed AS (
    SELECT
        *,
        CASE WHEN is_resolved AND resolution_timestamp >= alert_timestamp
        THEN (epoch_us(resolution_timestamp) - epoch_us(alert_timestamp)) / 60e6 END AS minutes
    FROM alert_history
    LEFT JOIN grid_nodes USING (node_id)
)
SELECT
    region,
    alert_type,
    severity,
    count(*) AS alert_count,
    count(*) FILTER (is_resolved IS NOT true) AS open_count,
    avg(minutes) AS mean_minutes,
    median(minutes) AS median_minutes,
    coalesce(sum(affected_mw), 0)::DOUBLE AS total_affected_mw
FROM timed
GROUP BY ALL
