-- The known nodes whose latest day in the landing table is over 1.2 times the seven-day mean.
WITH last_week AS (
    SELECT node_id, reading_timestamp::DATE AS day, sum(consumption_mwh) AS daily
    FROM landed_readings
    WHERE reading_timestamp IS NOT NULL
    GROUP BY node_id, day
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY day DESC) <= 7
),
compared AS (
    SELECT
        node_id,
        max(day) AS reading_date,
        arg_max_null(daily, day) AS latest,
        sum(daily) AS week_sum,
        count(daily) AS week_values,
        count(*) AS days_in_window
    FROM last_week
    GROUP BY node_id
)
SELECT
    node_id,
    node_name,
    node_type,
    region,
    reading_date,
    round(latest, 2)::DOUBLE AS daily_consumption_mwh,
    round((week_sum / week_values)::DECIMAL(38, 7), 2)::DOUBLE AS rolling_7day_avg_mwh,
    days_in_window,
    round(
        (100 * (latest * week_values - week_sum) / nullif(week_sum, 0))::DECIMAL(38, 10), 2
    )::DOUBLE AS pct_above_avg
FROM compared
JOIN grid_nodes USING (node_id)
WHERE 5 * latest * week_values > 6 * week_sum
