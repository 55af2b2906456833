SELECT
    ['week', 'node_type', 'region', 'all'][bit_count(grouping(region, node_type, week_start)) + 1]
        AS total_level,
    region,
    node_type,
    week_start,
    coalesce(sum(consumption_mwh), 0)::DOUBLE AS total_consumption_mwh,
    coalesce(sum(generation_mwh), 0)::DOUBLE AS total_generation_mwh,
    coalesce(sum(net_flow_mwh), 0)::DOUBLE AS net_flow_mwh,
    coalesce(sum(generation_mwh) FILTER (is_renewable), 0)::DOUBLE AS renewable_generation_mwh,
    count(DISTINCT node_id) AS node_count,
    count(*) AS reading_count
FROM (SELECT *, date_trunc('week', reading_timestamp)::DATE AS week_start FROM $archived_readings)
JOIN grid_nodes USING (node_id)
WHERE reading_timestamp IS NOT NULL
GROUP BY ROLLUP (region, node_type, week_start)
HAVING count(*) > 0
