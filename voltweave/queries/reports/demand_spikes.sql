WITH steps AS (
    SELECT
        *,
        lag(consumption_mwh) OVER (PARTITION BY node_id ORDER BY reading_timestamp, reading_id)
            AS earlier,
        consumption_mwh - earlier AS delta
    FROM $clean_readings
    WHERE reading_timestamp IS NOT NULL
)
SELECT
    reading_id,
    node_id,
    node_type,
    region,
    reading_timestamp,
    round(consumption_mwh, 3)::DOUBLE AS consumption_mwh,
    round(earlier, 3)::DOUBLE AS prev_hour_consumption,
    round(delta, 3)::DOUBLE AS hour_delta_mwh,
    round((100 * delta / nullif(earlier, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pct_change
FROM steps
WHERE 2 * abs(delta) > abs(earlier)
ORDER BY abs(pct_change) DESC, reading_id
