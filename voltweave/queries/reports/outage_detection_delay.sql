WITH starts AS (
    SELECT reading_id, node_id, reading_timestamp AS started_at
    FROM $archived_readings
    WHERE node_id IS NOT NULL AND reading_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY node_id ORDER BY reading_timestamp, reading_id)
    QUALIFY outage_flag AND lag(outage_flag) OVER in_order IS NOT true
),
logged AS (
    SELECT node_id, alert_timestamp, min(alert_id) AS alert_id
    FROM alert_history
    WHERE alert_type = 'Outage'
    GROUP BY ALL
),
matched AS (
    SELECT s.*, alert_id, (epoch_us(alert_timestamp) - epoch_us(started_at)) / 60e6 AS minutes
    FROM starts AS s
    ASOF LEFT JOIN logged AS a ON s.node_id = a.node_id AND started_at <= alert_timestamp
)
SELECT
    reading_id,
    node_id,
    started_at,
    CASE WHEN minutes <= 24 * 60 THEN alert_id END AS alert_id,
    CASE WHEN minutes <= 24 * 60 THEN minutes END AS delay_minutes
FROM matched
