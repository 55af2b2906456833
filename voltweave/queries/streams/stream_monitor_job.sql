SELECT output_name, row_count, coalesce(measure, 0)::DOUBLE AS measure_total
FROM (
    SELECT 'faults', count(*), sum(consumption_mwh) FROM $fault_alerts
    UNION ALL SELECT 'overvoltage', count(*), sum(avg_voltage_kv) FROM $overvoltage_windows
    UNION ALL SELECT 'peak', count(*), sum(total_consumption_mwh) FROM $peak_windows
    UNION ALL SELECT 'rolling', count(*), sum(rolling_avg_consumption_mwh) FROM $rolling_windows
    UNION ALL SELECT 'renewable', count(*), sum(renewable_generation_mwh) FROM $renewable_windows
    UNION ALL SELECT 'landing', count(*), sum(consumption_mwh) FROM $landed_messages
) AS totals (output_name, row_count, measure)
