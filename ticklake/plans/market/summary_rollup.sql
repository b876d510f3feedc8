WITH periods AS (
    SELECT *, 'week' AS level, strftime(date_trunc('week', ingest_date::DATE), '%Y-%m-%d') AS period
    FROM usable_history
    UNION ALL
    SELECT *, 'month', left(ingest_date, 7) FROM usable_history
    UNION ALL
    SELECT *, 'all', 'all' FROM usable_history
)
SELECT level, period, symbol, max(price_usd) AS high_price, min(price_usd) AS low_price,
    avg(price_usd) AS avg_price, count(*) AS tick_count, count(DISTINCT ingest_date) AS active_days
FROM periods
WHERE period IS NOT NULL
GROUP BY 1, 2, 3
