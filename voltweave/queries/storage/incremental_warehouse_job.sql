WITH sound AS (
    SELECT 'export_lines' AS source_table, file_name, line_no, typed.consumption_mwh AS measure
    FROM $parsed_exports
    WHERE NOT is_bad
    UNION ALL SELECT 'node_lines', file_name, line_no, capacity_mw FROM $loaded_nodes
    UNION ALL SELECT 'alert_lines', file_name, line_no, affected_mw FROM $loaded_alerts
),
files AS (
    SELECT
        source_table,
        file_name,
        count(*) FILTER (line_no <> 1) AS rows_parsed,
        rows_parsed - count(sound.line_no) AS bad_lines,
        coalesce(sum(measure), 0) AS measure_total
    FROM $delivered_lines
    LEFT JOIN sound USING (source_table, file_name, line_no)
    WHERE source_table IN ('export_lines', 'node_lines', 'alert_lines')
    GROUP BY source_table, file_name
)
SELECT
    source_table,
    file_name,
    if(aborted, 'aborted', 'loaded') AS status,
    rows_parsed,
    bad_lines,
    if(aborted, 0, rows_parsed - bad_lines) AS rows_loaded,
    if(aborted, 0, measure_total)::DOUBLE AS measure_total
FROM (
    SELECT
        *,
        bool_or(source_table = 'export_lines' AND bad_lines > 0)
            OVER (PARTITION BY source_table, split_part(file_name, '/', 1)) AS aborted
    FROM files
)
