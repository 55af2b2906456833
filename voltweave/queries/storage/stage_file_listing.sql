SELECT source_table AS location, file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM $delivered_lines
GROUP BY ALL
