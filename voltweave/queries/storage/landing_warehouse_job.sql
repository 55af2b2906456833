SELECT table_name, row_count, coalesce(measure, 0)::DOUBLE AS measure_total
FROM (
    SELECT 'landing', count(*), sum(consumption_mwh) FROM landed_readings
    UNION ALL
    SELECT 'nodes', count(*), sum(capacity_mw) FROM grid_nodes
    UNION ALL
    SELECT 'hourly_stats', count(*), sum(avg_consumption_mwh) FROM $hourly_stats
    UNION ALL
    SELECT 'top_outages', count(*), sum(total_outage_hours) FROM $longest_outages
    UNION ALL
    SELECT 'renewable_share', count(*), sum(renewable_generation_mwh) FROM $renewable_share
    UNION ALL
    SELECT 'surges', count(*), sum(daily_consumption_mwh) FROM $surges
) AS totals (table_name, row_count, measure)
