WITH windows AS (
    SELECT symbol, timestamp // 60 + ahead AS end_minute, avg(price_usd) AS avg_price
    FROM punctual_ticks, unnest(range(1, 6)) AS minutes(ahead)
    GROUP BY 1, 2
)
SELECT partition_id, message_offset, ticks.symbol, price_usd,
    epoch_ms(end_minute * 60000) AS window_end, avg_price,
    (price_usd - avg_price) / avg_price * 100 AS pct_deviation
FROM punctual_ticks ticks
JOIN windows ON windows.symbol = ticks.symbol AND end_minute = timestamp // 60
WHERE abs(pct_deviation) > 0.5
