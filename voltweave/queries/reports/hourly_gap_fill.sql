WITH hours AS (
    SELECT
        node_id,
        date_trunc('hour', reading_timestamp) AS start,
        sum(consumption_mwh)::DOUBLE / count(consumption_mwh) AS level
    FROM $archived_readings
    WHERE node_id IS NOT NULL AND reading_timestamp IS NOT NULL AND consumption_mwh IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT
        *,
        date_diff('hour', start, lead(start) OVER in_time) AS span,
        lead(level) OVER in_time AS next_level
    FROM hours
    WINDOW in_time AS (PARTITION BY node_id ORDER BY start)
)
SELECT node_id, start AS hour_bucket, level AS consumption_mwh, false AS is_filled
FROM hours
UNION ALL
SELECT node_id, start + to_hours(step), level + (next_level - level) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 7)
