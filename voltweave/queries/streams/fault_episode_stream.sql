WITH marked AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY node_id ORDER BY event_time)
            > INTERVAL 5 MINUTE AS after_pause
    FROM $fault_alerts
    WHERE node_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY node_id ORDER BY event_time) AS episode
    FROM marked
)
SELECT
    node_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS fault_count,
    count(*) FILTER (outage_flag) AS outage_count,
    min(frequency_hz) AS min_frequency_hz
FROM numbered
GROUP BY node_id, episode
