WITH lenient AS (
    SELECT
        texts[2] AS node_id,
        TRY_CAST(regexp_extract(texts[3], '^\d{4}-\d\d-\d\d') AS DATE) AS date,
        [
            TRY_CAST(if(texts[i] IS NULL, '0', numerals[i]) AS DOUBLE)
            FOR i IN [4, 5, 6, 9]
        ] AS numbers,
        lower(trim(texts[12])) = 'true' AS outage_flag
    FROM $parsed_messages
),
planned AS (
    SELECT
        *,
        numbers[1] AS consumption_mwh,
        numbers[2] AS generation_mwh,
        numbers[3] AS net_flow_mwh,
        numbers[4] AS power_factor
    FROM lenient
    JOIN grid_nodes USING (node_id)
    WHERE year(date) >= 1 AND list_count(numbers) = 4
)
SELECT * FROM $regional_summary
