SELECT
    alert_id,
    node_id,
    alert_type,
    alert_timestamp,
    count(*) OVER week_before AS prior_alerts,
    max(alert_timestamp) OVER week_before AS previous_alert_at,
    coalesce(sum(affected_mw) OVER week_before, 0)::DOUBLE AS prior_affected_mw
FROM alert_history
WHERE node_id IS NOT NULL AND alert_type IS NOT NULL AND alert_timestamp IS NOT NULL
WINDOW week_before AS (
    PARTITION BY node_id, alert_type
    ORDER BY alert_timestamp
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY prior_alerts >= 2
