WITH marked AS (
    SELECT *, coalesce(
        ingest_date IN (SELECT strftime(make_timestamp(arrival), '%Y-%m-%d') FROM topic_lines), false
    ) AS reloaded
    FROM json_ticks
    WHERE is_usable
)
SELECT ingest_date, symbol, count(*) AS tick_count, avg(price_usd) AS avg_price, reloaded
FROM marked
WHERE reloaded = (origin = 'topic')
GROUP BY ALL
