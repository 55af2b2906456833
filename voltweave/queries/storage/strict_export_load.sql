WITH contents AS (
    SELECT
        folder,
        count(*) FILTER (is_bad) AS bad,
        count(*) AS data_lines,
        sum(typed.consumption_mwh) AS consumption
    FROM $parsed_exports
    GROUP BY folder
)
SELECT
    folder,
    if(bad > 0, 'aborted', 'loaded') AS status,
    coalesce(bad, 0) AS bad_lines,
    if(bad = 0, data_lines, 0) AS rows_loaded,
    if(bad = 0, coalesce(consumption, 0), 0)::DOUBLE AS total_consumption_mwh
FROM (SELECT DISTINCT split_part(file_name, '/', 1) AS folder FROM export_lines)
LEFT JOIN contents USING (folder)
