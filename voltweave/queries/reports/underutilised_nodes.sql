WITH levels AS (
    SELECT node_id, node_type, region, avg(consumption_mwh) AS level
    FROM $clean_readings
    GROUP BY ALL
),
rated AS (
    SELECT
        l.*,
        node_name,
        capacity_mw,
        (100 * level / nullif(capacity_mw, 0))::DECIMAL(38, 10) AS unrounded_pct,
        unnest([20, 50]) AS below_pct
    FROM levels AS l
    JOIN grid_nodes USING (node_id)
)
SELECT
    below_pct,
    node_id,
    node_name,
    node_type,
    region,
    capacity_mw,
    round(level::DECIMAL(38, 10), 3)::DOUBLE AS avg_consumption_mwh,
    round(unrounded_pct, 2)::DOUBLE AS utilisation_pct
FROM rated
WHERE unrounded_pct < below_pct
ORDER BY utilisation_pct, node_id, node_type, region, below_pct
