SELECT ingest_date AS date, symbol, max(price_usd) AS high_price, min(price_usd) AS low_price,
    avg(price_usd) AS avg_price, count(*) AS tick_count
FROM topic_ticks
WHERE is_usable
GROUP BY 1, 2
