SELECT symbol, epoch_ms(minute * 1000) AS grid_time,
    arg_max(price_usd, timestamp) AS price_usd, minute - max(timestamp) AS age_seconds
FROM (
    SELECT *, unnest(range((timestamp + 59) // 60 * 60, timestamp + 300, 60)) AS minute
    FROM second_prices
)
GROUP BY symbol, minute
