WITH steps AS (
    SELECT
        *,
        lag(consumption_mwh) OVER (PARTITION BY node_id ORDER BY reading_timestamp, reading_id)
            AS earlier,
        abs(consumption_mwh - earlier) AS jump
    FROM power_readings
    WHERE reading_timestamp IS NOT NULL
)
SELECT
    node_id,
    reading_timestamp,
    consumption_mwh AS current_consumption,
    earlier AS prev_consumption,
    round((100 * jump / nullif(earlier, 0))::DECIMAL(38, 8), 1)::DOUBLE AS pct_change,
    if(2 * consumption_mwh > 3 * earlier, 'SPIKE UP', 'SPIKE DOWN') AS spike_type
FROM steps
WHERE 2 * jump > earlier
ORDER BY pct_change DESC, reading_id, earlier
LIMIT 20
