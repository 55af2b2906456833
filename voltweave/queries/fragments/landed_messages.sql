-- The decoded messages of known nodes, with the node's attributes.
SELECT m.*, n.region, n.node_type, n.is_renewable
FROM $decoded_messages AS m
JOIN grid_nodes AS n USING (node_id)
