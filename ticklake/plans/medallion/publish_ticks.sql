SELECT symbol, price_usd, timestamp, ingest_time FROM inspected_frames WHERE reason IS NULL
