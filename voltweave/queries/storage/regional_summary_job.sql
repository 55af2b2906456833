WITH planned AS (FROM $planning_readings JOIN $planning_nodes USING (node_id))
SELECT * FROM $regional_summary
