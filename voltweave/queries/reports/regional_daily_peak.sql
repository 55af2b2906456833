WITH node_hours AS (
    SELECT
        region,
        reading_timestamp::DATE AS reading_date,
        hour(reading_timestamp)::INTEGER AS hour,
        node_id,
        sum(consumption_mwh) AS drawn
    FROM $clean_readings
    WHERE region IS NOT NULL AND reading_timestamp IS NOT NULL AND consumption_mwh IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT
        region,
        reading_date,
        hour,
        sum(drawn) AS demand,
        first(node_id ORDER BY drawn DESC, node_id) AS top_node
    FROM node_hours
    GROUP BY ALL
)
SELECT
    region,
    reading_date,
    first(hour ORDER BY demand DESC, hour) AS peak_hour,
    max(demand)::DOUBLE AS peak_consumption_mwh,
    count(*) AS hours_reported,
    CASE WHEN max(demand) > 0 THEN avg(demand) / max(demand) END AS load_factor,
    first(top_node ORDER BY demand DESC, hour) AS top_node_id
FROM hours
GROUP BY ALL
