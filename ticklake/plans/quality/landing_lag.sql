SELECT partition_id, last_landed_offset, max(message_offset) AS last_offset,
    count(*) FILTER (is_waiting) AS waiting_messages,
    coalesce(max(second) - min(second) FILTER (is_waiting), 0) AS lag_seconds,
    greatest(min(message_offset) - last_landed_offset - 1, 0) AS expired_messages
FROM (
    SELECT *, arrival // 1000000 AS second,
        coalesce(message_offset > last_landed_offset, true) AS is_waiting
    FROM topic_lines
    LEFT JOIN (
        SELECT partition_id, max(message_offset) AS last_landed_offset FROM bronze_lines GROUP BY 1
    ) USING (partition_id)
)
GROUP BY 1, 2
