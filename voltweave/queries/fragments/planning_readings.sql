-- The usable meter lines under the lenient rules.
SELECT
    fields[1] AS reading_id,
    fields[2] AS node_id,
    TRY_CAST(regexp_extract(fields[3], '^\d{4}-\d\d-\d\d') AS DATE) AS date,
    numbers[4] AS consumption_mwh,
    numbers[5] AS generation_mwh,
    numbers[6] AS net_flow_mwh,
    numbers[7] AS power_factor,
    lower(trim(fields[10])) = 'true' AS outage_flag
FROM (
    SELECT
        *,
        [TRY_CAST(if(f = '', '0', numerals[i]) AS DOUBLE) FOR f, i IN fields] AS numbers
    FROM $delivered_fields
    WHERE source_table = 'meter_lines'
)
WHERE len(fields) >= 10 AND year(date) >= 1 AND list_count(numbers[4:7]) = 4
