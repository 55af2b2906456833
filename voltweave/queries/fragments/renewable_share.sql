-- The landing table's generation per date and present region.
SELECT
    reading_date,
    region,
    round(total, 2)::DOUBLE AS total_generation_mwh,
    round(renewable, 2)::DOUBLE AS renewable_generation_mwh,
    round((100 * renewable / nullif(total, 0))::DECIMAL(38, 10), 2)::DOUBLE AS renewable_pct
FROM (
    SELECT
        reading_timestamp::DATE AS reading_date,
        n.region,
        sum(generation_mwh) AS total,
        coalesce(sum(generation_mwh) FILTER (is_renewable), 0) AS renewable
    FROM landed_readings
    JOIN grid_nodes AS n USING (node_id)
    GROUP BY ALL
)
