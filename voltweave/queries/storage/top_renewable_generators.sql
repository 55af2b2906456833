WITH planned AS (FROM $planning_readings JOIN $planning_nodes USING (node_id))
SELECT region, node_type, sum(renewable_generation_mwh::DECIMAL(28, 4))::DOUBLE AS total_renewable
FROM $regional_summary
GROUP BY ALL
ORDER BY total_renewable DESC, region, node_type
LIMIT 5
