-- Each region's hourly generation and its renewable share.
SELECT
    window_end,
    region,
    total::DOUBLE AS total_generation_mwh,
    renewable::DOUBLE AS renewable_generation_mwh,
    if(total > 0, round((100 * renewable / total)::DECIMAL(38, 10), 2), 0)::DOUBLE AS renewable_pct
FROM (
    SELECT
        date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
        region,
        sum(generation_mwh) AS total,
        coalesce(sum(generation_mwh) FILTER (is_renewable), 0) AS renewable
    FROM $landed_messages
    GROUP BY ALL
)
