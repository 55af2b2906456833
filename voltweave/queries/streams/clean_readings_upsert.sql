SELECT
    * EXCLUDE (message_id, is_renewable),
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN bool_or(message_id IS NULL) OVER (PARTITION BY reading_id) THEN 'updated'
        ELSE 'inserted'
    END AS change_type
FROM (FROM landed_readings UNION ALL BY NAME FROM $landed_messages)
WHERE reading_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading_id ORDER BY event_time DESC, message_id DESC NULLS LAST
) = 1
