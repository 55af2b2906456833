SELECT
    region,
    reading_date,
    round(daily, 2)::DOUBLE AS daily_generation_mwh,
    round((avg(daily) OVER recent)::DECIMAL(38, 7), 2)::DOUBLE AS moving_avg_30day_mwh,
    count(*) OVER recent AS days_in_window
FROM (
    SELECT region, reading_timestamp::DATE AS reading_date, sum(generation_mwh) AS daily
    FROM $clean_readings
    WHERE region IS NOT NULL AND reading_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY region ORDER BY reading_date ROWS 29 PRECEDING)
ORDER BY region, reading_date
