-- Each node's consumption in 15-minute windows that start every five minutes.
SELECT
    window_end,
    node_id,
    sum(consumption_mwh)::DOUBLE / count(consumption_mwh) AS rolling_avg_consumption_mwh,
    count(*) AS reading_count
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, event_time) + to_minutes(unnest([5, 10, 15])) AS window_end
    FROM $decoded_messages
)
GROUP BY ALL
