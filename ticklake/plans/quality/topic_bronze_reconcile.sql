WITH messages AS (
    SELECT partition_id, message_offset, count(bronze.line) AS copies,
        CASE
            WHEN count(arrival) = 0 THEN 'expired'
            WHEN copies = 0 AND count(topic.line) > 0 THEN 'not_landed'
            WHEN copies = 0 THEN 'skipped'
            WHEN bool_and(bronze.line IS NOT DISTINCT FROM topic.line) THEN 'matched'
            ELSE 'altered'
        END AS status
    FROM topic_lines topic FULL JOIN bronze_lines bronze USING (partition_id, message_offset)
    GROUP BY 1, 2
)
SELECT partition_id, status, count(*) AS message_count,
    min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    sum(greatest(copies - 1, 0))::BIGINT AS extra_copies
FROM messages
GROUP BY 1, 2
