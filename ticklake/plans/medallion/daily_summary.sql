SELECT
    CASE WHEN strftime(try_cast(ingest_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ingest_time
        THEN left(ingest_time, 10) END AS date,
    symbol, max(price_usd) AS high_price, min(price_usd) AS low_price, avg(price_usd) AS avg_price
FROM raw_ticks
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd)
GROUP BY 1, 2
