SELECT partition_id, message_offset, line,
    CASE WHEN message_offset < (
        SELECT max(message_offset) FROM bronze_lines WHERE partition_id = topic_lines.partition_id
    ) THEN 'hole' ELSE 'tail' END AS reason
FROM topic_lines ANTI JOIN bronze_lines USING (partition_id, message_offset)
WHERE line IS NOT NULL
