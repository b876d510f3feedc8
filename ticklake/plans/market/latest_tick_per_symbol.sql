SELECT symbol, price_usd, timestamp
FROM raw_ticks
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price_usd)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, price_usd DESC) = 1
