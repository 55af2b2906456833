WITH accepted AS (
    FROM $decoded_messages
    WHERE node_id IS NOT NULL AND reading_timestamp IS NOT NULL AND consumption_mwh IS NOT NULL
    WINDOW arrived_before AS (
        PARTITION BY node_id
        ORDER BY event_time, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY (reading_timestamp > max(reading_timestamp) OVER arrived_before) IS NOT false
),
steps AS (
    SELECT *, lag(consumption_mwh) OVER (PARTITION BY node_id ORDER BY reading_timestamp) AS earlier
    FROM accepted
)
SELECT
    message_id,
    node_id,
    reading_timestamp,
    consumption_mwh::DOUBLE AS consumption_mwh,
    earlier::DOUBLE AS prev_consumption_mwh,
    100 * (steps.consumption_mwh - earlier) / nullif(earlier, 0) AS pct_change
FROM steps
WHERE 2 * abs(steps.consumption_mwh - earlier) > abs(earlier)
