WITH clean AS (
    SELECT * REPLACE (
        CASE WHEN node_id NOT IN ('NULL', 'null') THEN node_id END AS node_id,
        CASE WHEN region NOT IN ('', 'NULL', 'null') THEN region END AS region,
        CASE WHEN node_type NOT IN ('', 'NULL', 'null') THEN node_type END AS node_type
    )
    FROM $landed_messages
    WHERE reading_id NOT IN ('NULL', 'null')
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY event_time DESC, message_id DESC
    ) = 1
)
SELECT * FROM $hourly_summary
