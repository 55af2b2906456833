-- The five known nodes with most outage rows in the landing table.
SELECT
    node_id,
    n.node_name,
    n.node_type,
    n.region,
    count(*)::DOUBLE AS total_outage_hours,
    count(*) FILTER (was_out IS NOT true) AS total_outage_events
FROM (
    SELECT node_id, outage_flag, lag(outage_flag) OVER in_order AS was_out
    FROM landed_readings
    WHERE reading_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY node_id ORDER BY reading_timestamp, reading_id, event_time)
)
JOIN grid_nodes AS n USING (node_id)
WHERE outage_flag
GROUP BY ALL
ORDER BY total_outage_hours DESC, node_id
LIMIT 5
