SELECT
    time_bucket(INTERVAL 15 MINUTE, reading_timestamp) + INTERVAL 15 MINUTE AS window_end,
    region,
    count(*) AS reading_count,
    sum(consumption_mwh)::DOUBLE AS total_consumption_mwh
FROM $landed_messages
WHERE event_time <= reading_timestamp + INTERVAL 20 SECOND
GROUP BY ALL
