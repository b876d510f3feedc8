WITH standing AS (
    SELECT *, least(lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp), timestamp + 300)
        AS ends
    FROM second_prices
)
SELECT symbol, epoch_ms(second // 3600 * 3600000) AS hour_start,
    count(*) AS covered_seconds, favg(price_usd) AS weighted_price
FROM (SELECT symbol, price_usd, unnest(range(timestamp, ends)) AS second FROM standing)
GROUP BY 1, 2
