-- Each node's first usable line under the lenient rules.
SELECT
    fields[1] AS node_id,
    fields[3] AS node_type,
    fields[4] AS region,
    TRY_CAST(if(fields[6] = '', '0', numerals[6]) AS DOUBLE) AS capacity_mw,
    lower(trim(fields[7])) = 'true' AS is_renewable,
    count(*) OVER (PARTITION BY fields[1]) AS line_count
FROM $delivered_fields
WHERE source_table = 'node_lines' AND len(fields) >= 7 AND node_id <> '' AND capacity_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name, line_no) = 1
