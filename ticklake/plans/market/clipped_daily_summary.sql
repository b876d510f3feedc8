WITH RECURSIVE passes AS (
    SELECT ingest_date AS date, symbol, count(*) AS ticks, list(price_usd) AS prices
    FROM usable_history GROUP BY 1, 2
    UNION ALL
    SELECT date, symbol, ticks, near
    FROM (
        SELECT *, list_filter(prices, lambda price: abs(price - mean) <= reach) AS near
        FROM (
            SELECT *, list_avg(prices) AS mean, 3 * list_stddev_pop(prices) + 1e-9 * mean AS reach
            FROM passes
        )
    )
    WHERE len(near) < len(prices)
)
SELECT date, symbol, list_max(prices) AS high_price, list_min(prices) AS low_price,
    list_avg(prices) AS avg_price, len(prices) AS kept_ticks, ticks - len(prices) AS removed_ticks
FROM passes
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY len(prices)) = 1
