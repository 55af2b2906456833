-- The alert lines that a tolerant load accepts.
SELECT typed.*, file_name, line_no
FROM $parsed_alerts
WHERE len(fields) = width AND texts[1] IS NOT NULL AND first_bad IS NULL
