-- The typed readings of the messages whose body is a JSON object.
SELECT message_id, event_time, typed.*
FROM $parsed_messages
WHERE is_object
