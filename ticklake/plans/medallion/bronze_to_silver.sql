SELECT symbol, price_usd, timestamp, ingest_time, epoch_ms(timestamp * 1000) AS event_time
FROM bronze_ticks
WHERE is_placed AND price_usd > 0 AND NOT isnan(price_usd)
