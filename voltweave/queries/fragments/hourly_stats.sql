-- Consumption statistics of the landing table per node and calendar hour.
SELECT
    node_id,
    year(reading_timestamp)::INTEGER AS year,
    month(reading_timestamp)::INTEGER AS month,
    day(reading_timestamp)::INTEGER AS day,
    hour(reading_timestamp)::INTEGER AS hour,
    sum(consumption_mwh)::DOUBLE / count(consumption_mwh) AS avg_consumption_mwh,
    min(consumption_mwh)::DOUBLE AS min_consumption_mwh,
    max(consumption_mwh)::DOUBLE AS max_consumption_mwh,
    count(*) AS reading_count
FROM landed_readings
GROUP BY ALL
