SELECT left(ingest_time, 10) AS date, symbol,
    max(price_usd) AS high_price, min(price_usd) AS low_price, avg(price_usd) AS avg_price
FROM inspected_frames
WHERE reason IS NULL AND price_usd > 0 AND NOT isnan(price_usd)
GROUP BY 1, 2
