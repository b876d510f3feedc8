WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)
        - row_number() OVER (PARTITION BY symbol, price_usd ORDER BY timestamp) AS run
    FROM second_prices
)
SELECT symbol, epoch_ms(min(timestamp) * 1000) AS run_start,
    epoch_ms(max(timestamp) * 1000) AS run_end, price_usd, count(*) AS observed_seconds
FROM numbered
GROUP BY symbol, price_usd, run
HAVING count(*) >= 5 AND max(timestamp) - min(timestamp) >= 600
