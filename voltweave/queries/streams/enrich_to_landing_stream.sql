SELECT * EXCLUDE (message_id, is_renewable) FROM $landed_messages
