-- The quarter hours in which a region's consumption is over its limit.
SELECT
    time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end,
    region,
    sum(consumption_mwh)::DOUBLE AS total_consumption_mwh,
    min(total_capacity_mw)::DOUBLE AS total_capacity_mw,
    min(c.total_capacity_mw * 0.8)::DOUBLE AS peak_threshold_mwh,
    1 AS is_peak_window
FROM $landed_messages
JOIN region_capacity AS c USING (region)
GROUP BY window_end, region
HAVING sum(consumption_mwh) > min(c.total_capacity_mw * 0.8)
