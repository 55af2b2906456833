WITH marked AS (
    SELECT
        *,
        count(*) FILTER (outage_flag IS NOT true) OVER in_order AS breaks,
        CASE WHEN lead(outage_flag) OVER in_order IS NOT true
        THEN lead(reading_timestamp) OVER in_order END AS recovery
    FROM $clean_readings
    WHERE reading_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY node_id ORDER BY reading_timestamp, reading_id)
)
SELECT
    node_id,
    row_number() OVER (PARTITION BY node_id ORDER BY breaks) AS event_no,
    min(reading_timestamp) AS started_at,
    max(reading_timestamp) AS ended_at,
    count(*) AS outage_readings,
    max(recovery) AS recovered_at
FROM marked
WHERE outage_flag
GROUP BY node_id, breaks
