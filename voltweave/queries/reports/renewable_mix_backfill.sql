SELECT
    start + INTERVAL 1 HOUR AS window_end,
    region,
    total::DOUBLE AS total_generation_mwh,
    renewable::DOUBLE AS renewable_generation_mwh,
    if(total > 0, round((100 * renewable / total)::DECIMAL(38, 10), 2), 0)::DOUBLE AS renewable_pct,
    start::DATE AS date
FROM (
    SELECT
        date_trunc('hour', reading_timestamp) AS start,
        region,
        sum(generation_mwh) AS total,
        coalesce(sum(generation_mwh) FILTER (is_renewable), 0) AS renewable
    FROM $archived_readings
    JOIN grid_nodes USING (node_id)
    WHERE reading_timestamp IS NOT NULL
    GROUP BY ALL
)
