SELECT seconds::BIGINT AS bar_seconds, symbol,
    epoch_ms(timestamp // seconds * seconds * 1000) AS bar_start,
    first(price_usd ORDER BY timestamp, price_usd) AS open_price,
    max(price_usd) AS high_price, min(price_usd) AS low_price,
    last(price_usd ORDER BY timestamp, price_usd) AS close_price,
    avg(price_usd) AS avg_price, count(*) AS tick_count
FROM usable_history, unnest([60, 300, 3600, 86400]) AS lengths(seconds)
GROUP BY 1, 2, 3
