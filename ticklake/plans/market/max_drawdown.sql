WITH falls AS (
    SELECT *, max(price_usd) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak_price,
        1 - price_usd / peak_price AS drawdown
    FROM second_prices
),
worst AS (
    SELECT * FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, timestamp) = 1
)
SELECT symbol, coalesce(drawdown, 0) AS drawdown,
    (
        SELECT epoch_ms(min(other.timestamp) * 1000) FROM second_prices other
        WHERE other.symbol = worst.symbol AND other.price_usd = peak_price
    ) AS peak_time,
    peak_price, epoch_ms(timestamp * 1000) AS trough_time, price_usd AS trough_price,
    (
        SELECT epoch_ms(min(other.timestamp) * 1000) FROM second_prices other
        WHERE other.symbol = worst.symbol AND other.timestamp > worst.timestamp
            AND other.price_usd >= peak_price
    ) AS recovery_time
FROM (SELECT DISTINCT symbol FROM second_prices) LEFT JOIN worst USING (symbol)
