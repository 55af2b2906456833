WITH delivered AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM $loaded_nodes
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT
    d.*,
    CASE
        WHEN stored.node_id IS NULL THEN 'inserted'
        WHEN d IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM delivered AS d
LEFT JOIN grid_nodes AS stored ON d.node_id = stored.node_id
UNION ALL
SELECT *, 'absent' FROM grid_nodes ANTI JOIN delivered USING (node_id)
