SELECT partition_id, message_offset, symbol, price_usd, timestamp, ingest_time,
    epoch_ms(timestamp * 1000) AS event_time
FROM topic_ticks
