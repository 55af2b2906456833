WITH landing AS (
    SELECT typed.*, file_name, line_no
    FROM $parsed_exports
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY folder)
),
clean AS (
    FROM landing
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY event_time DESC NULLS LAST, file_name DESC, line_no DESC
    ) = 1
),
readings AS (FROM clean WHERE node_id IS NOT NULL)
SELECT
    'landing' AS table_name,
    count(*) AS total_rows,
    'export folders without a bad line' AS source_label
FROM landing
UNION ALL
SELECT 'nodes', count(*), 'node files'
FROM $parsed_nodes
WHERE len(fields) = width AND first_bad IS NULL
UNION ALL
SELECT 'clean', count(*), 'landing without replays' FROM clean
UNION ALL
SELECT 'hourly_summary', count(*), 'clean by node and hour' FROM $hourly_summary
UNION ALL
SELECT 'anomalies', count(*), 'clean beyond three deviations' FROM $scored WHERE abs(z) > 3
UNION ALL
SELECT
    'generation_trend',
    count(DISTINCT (region, reading_timestamp::DATE)),
    'clean by region and date'
FROM clean
WHERE region IS NOT NULL AND reading_timestamp IS NOT NULL
