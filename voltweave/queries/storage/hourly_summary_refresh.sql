WITH versions AS (
    SELECT true AS refreshed, * FROM landed_readings
    UNION ALL
    SELECT false, * FROM landed_readings
    WHERE event_time < (SELECT max(event_time) FROM landed_readings) - INTERVAL 7 DAY
),
summaries AS (
    SELECT
        refreshed,
        node_id,
        node_type,
        region,
        date_trunc('hour', reading_timestamp) AS hour_bucket,
        {
            readings: count(*),
            outages: count(*) FILTER (outage_flag),
            consumption: sum(consumption_mwh),
            generation: sum(generation_mwh)
        } AS totals
    FROM (
        FROM versions
        QUALIFY row_number() OVER (PARTITION BY refreshed, reading_id ORDER BY event_time DESC) = 1
    )
    GROUP BY ALL
),
compared AS (
    SELECT
        node_id,
        node_type,
        region,
        hour_bucket,
        any_value(totals) FILTER (NOT refreshed) AS earlier,
        any_value(totals) FILTER (refreshed) AS later
    FROM summaries
    GROUP BY ALL
)
SELECT
    node_id,
    node_type,
    region,
    hour_bucket,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    coalesce(later.readings, 0) AS reading_count,
    coalesce(later.outages, 0) AS outage_readings,
    later.consumption::DOUBLE AS total_consumption_mwh,
    later.generation::DOUBLE AS total_generation_mwh
FROM compared
WHERE earlier IS DISTINCT FROM later
