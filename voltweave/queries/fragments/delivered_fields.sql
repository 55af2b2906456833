-- Every data line with its fields as written, and read as text, numerals, times and flags.
SELECT
    *,
    [CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END FOR f IN fields] AS texts,
    [CASE WHEN regexp_full_match(f, '-?\d+(\.\d+)?') THEN f END FOR f IN fields] AS numerals,
    [
        CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z') AND f >= '0001'
        THEN TRY_CAST(f AS TIMESTAMP) END
        FOR f IN fields
    ] AS times,
    [CASE lower(f) WHEN 'true' THEN true WHEN 'false' THEN false END FOR f IN fields] AS flags
FROM (
    SELECT
        *,
        [
            CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM $delivered_lines
    WHERE line_no <> 1
)
