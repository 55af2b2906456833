SELECT
    node_id,
    reading_date,
    round(daily, 2)::DOUBLE AS daily_consumption_mwh,
    round((avg(daily) OVER week)::DECIMAL(38, 7), 2)::DOUBLE AS rolling_7day_avg_mwh,
    count(*) OVER week AS days_in_window
FROM (
    SELECT node_id, reading_timestamp::DATE AS reading_date, sum(consumption_mwh) AS daily
    FROM $clean_readings
    WHERE reading_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY node_id ORDER BY reading_date ROWS 6 PRECEDING)
