SELECT
    reading_timestamp::DATE AS reading_date,
    hour(reading_timestamp)::INTEGER AS reading_hour,
    count(*) AS row_count,
    count(message_id) AS streamed_rows,
    count(DISTINCT node_id) AS node_count,
    max(event_time) AS last_arrival,
    sum(consumption_mwh)::DOUBLE AS total_consumption_mwh
FROM (SELECT * FROM landed_readings UNION ALL BY NAME SELECT * FROM $landed_messages)
GROUP BY ALL
