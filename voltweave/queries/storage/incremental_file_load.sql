SELECT
    file_name,
    count(*) FILTER (line_no <> 1) AS rows_parsed,
    count(reading_id) AS rows_loaded,
    rows_parsed - rows_loaded AS rows_rejected,
    coalesce(sum(consumption_mwh), 0)::DOUBLE AS total_consumption_mwh
FROM reading_lines
LEFT JOIN $loaded_readings USING (file_name, line_no)
GROUP BY file_name
