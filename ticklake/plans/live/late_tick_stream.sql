SELECT partition_id, message_offset, symbol, price_usd, timestamp,
    max(timestamp) OVER (PARTITION BY partition_id ORDER BY message_offset) - timestamp
        AS seconds_behind
FROM topic_ticks
QUALIFY seconds_behind > 60
