-- The utilisation of every known node in the archive.
SELECT
    node_id,
    node_name,
    node_type,
    region,
    capacity_mw,
    round(level::DECIMAL(38, 10), 4)::DOUBLE AS avg_consumption_mwh,
    (100 * level / nullif(capacity_mw, 0))::DECIMAL(38, 10) AS unrounded_pct,
    round(unrounded_pct, 2)::DOUBLE AS utilisation_pct
FROM (SELECT node_id, avg(consumption_mwh) AS level FROM power_readings GROUP BY node_id)
JOIN grid_nodes USING (node_id)
