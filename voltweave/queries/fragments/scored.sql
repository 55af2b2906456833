-- The rows of a table "readings" with their node's statistics and their signed score.
SELECT
    *,
    avg(consumption_mwh) OVER node AS node_mean,
    stddev_samp(consumption_mwh) OVER node AS node_std,
    (consumption_mwh - node_mean) / node_std AS z
FROM readings
WINDOW node AS (PARTITION BY node_id)
QUALIFY min(consumption_mwh) OVER node < max(consumption_mwh) OVER node
