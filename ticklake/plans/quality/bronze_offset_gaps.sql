SELECT partition_id, message_offset + 1 AS first_missing,
    lead(message_offset) OVER (PARTITION BY partition_id ORDER BY message_offset) - 1 AS last_missing,
    last_missing - message_offset AS missing_count, min(file_path) AS file_before
FROM bronze_lines
GROUP BY partition_id, message_offset
QUALIFY missing_count > 0
