SELECT symbol, timestamp, count(*) OVER recent AS tick_count, avg(price_usd) OVER recent AS avg_price,
    max(price_usd) OVER recent AS high_price, min(price_usd) OVER recent AS low_price
FROM usable_history
WINDOW recent AS (PARTITION BY symbol ORDER BY timestamp RANGE 299 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp) = 1
