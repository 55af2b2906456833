SELECT
    reading_timestamp::DATE AS reading_date,
    hour(reading_timestamp)::INTEGER AS reading_hour,
    count(*) AS row_count,
    count(DISTINCT node_id) AS node_count,
    sum(consumption_mwh)::DOUBLE AS total_consumption_mwh
FROM power_readings
GROUP BY ALL
