SELECT symbol, epoch_ms(timestamp // 60 * 60000) AS bar_start,
    first(price_usd ORDER BY timestamp, price_usd) AS open_price,
    max(price_usd) AS high_price, min(price_usd) AS low_price,
    last(price_usd ORDER BY timestamp, price_usd) AS close_price, count(*) AS tick_count
FROM punctual_ticks
WHERE timestamp // 60 * 60 + 120 <= (SELECT max(timestamp) FROM punctual_ticks)
GROUP BY 1, 2
