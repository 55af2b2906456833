SELECT
    message_id,
    event_time,
    CASE
        WHEN NOT is_object THEN 'not_object'
        WHEN first_missing IS NOT NULL THEN 'missing_key'
        WHEN first_bad IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN is_object THEN names[coalesce(first_missing, first_bad)] END AS field_name
FROM (
    SELECT
        *,
        list_min([i FOR i IN [1, 2, 3] IF texts[i] IS NULL]) AS first_missing,
        $first_bad_field AS first_bad
    FROM $parsed_messages
)
WHERE reason IS NOT NULL
