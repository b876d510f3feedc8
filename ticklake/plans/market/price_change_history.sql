WITH reports AS (
    SELECT epoch_ms(timestamp // 30 * 30000) AS slot_start, symbol, timestamp, price_usd
    FROM raw_ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price_usd)
    QUALIFY row_number() OVER (
        PARTITION BY slot_start, symbol ORDER BY timestamp DESC, price_usd DESC
    ) = 1
)
SELECT *, lag(price_usd) OVER (PARTITION BY symbol ORDER BY slot_start) AS previous_price,
    price_usd - previous_price AS diff,
    CASE WHEN previous_price = 0 THEN 0 ELSE diff / previous_price * 100 END AS pct_change,
    CASE WHEN diff > 0 THEN 'up' WHEN diff < 0 THEN 'down' WHEN diff = 0 THEN 'flat' ELSE 'start' END
        AS trend
FROM reports
