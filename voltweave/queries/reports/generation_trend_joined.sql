SELECT
    region,
    day,
    daily::DOUBLE AS daily_generation_mwh,
    round((avg(daily) OVER recent)::DECIMAL(38, 7), 2)::DOUBLE AS moving_avg_30d
FROM (
    SELECT region, reading_timestamp::DATE::TIMESTAMP AS day, round(sum(generation_mwh), 2) AS daily
    FROM power_readings
    JOIN grid_nodes USING (node_id)
    WHERE reading_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY region ORDER BY day ROWS 29 PRECEDING)
ORDER BY region, day
