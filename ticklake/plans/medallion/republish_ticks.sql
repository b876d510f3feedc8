SELECT symbol, price_usd, timestamp, ingest_time FROM raw_ticks
