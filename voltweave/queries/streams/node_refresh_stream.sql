WITH delivered AS (
    SELECT node_id, region, node_type
    FROM $loaded_nodes
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY file_name DESC, line_no DESC) = 1
),
looked_up AS (
    SELECT
        m.*,
        event_time < TIMESTAMP '2024-03-27' AS is_early,
        if(g.node_id IS NULL, NULL, {region: g.region, node_type: g.node_type}) AS old_node,
        if(d.node_id IS NULL, old_node, {region: d.region, node_type: d.node_type}) AS new_node,
        if(is_early, old_node, new_node) AS met
    FROM $decoded_messages AS m
    LEFT JOIN grid_nodes AS g ON m.node_id = g.node_id
    LEFT JOIN delivered AS d ON m.node_id = d.node_id
    WHERE m.node_id IS NOT NULL
)
SELECT
    message_id,
    event_time,
    node_id,
    CASE
        WHEN met IS NOT NULL THEN 'landed'
        WHEN new_node IS NOT NULL THEN 'recovered'
        ELSE 'held'
    END AS status,
    (coalesce(met, new_node)).region AS region,
    (coalesce(met, new_node)).node_type AS node_type
FROM looked_up
