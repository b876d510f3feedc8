SELECT symbol, price_usd, timestamp, make_timestamp(arrival) AS first_seen_at
FROM topic_ticks
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, price_usd DESC, arrival) = 1
