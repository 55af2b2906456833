SELECT
    node_id,
    lag(gap_end) OVER (PARTITION BY node_id ORDER BY gap_end) AS gap_start,
    gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
    date_diff('hour', gap_start, gap_end) - 1 AS missing_hours
FROM (SELECT DISTINCT node_id, reading_timestamp AS gap_end FROM power_readings)
WHERE node_id IS NOT NULL AND gap_end IS NOT NULL
QUALIFY gap_hours > 1
