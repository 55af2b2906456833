SELECT node_id, last_heard_at, last_heard_at + INTERVAL 30 MINUTE AS alert_at
FROM (SELECT DISTINCT partition_key AS node_id, event_time AS last_heard_at FROM grid_messages)
WHERE node_id IS NOT NULL
QUALIFY alert_at < coalesce(
    lead(last_heard_at) OVER (PARTITION BY node_id ORDER BY last_heard_at),
    (SELECT max(event_time) FROM grid_messages)
)
