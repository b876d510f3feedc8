WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp, price_usd) = 1 AS is_first,
        count(DISTINCT price_usd) OVER (PARTITION BY symbol, timestamp) > 1 AS has_rival
    FROM usable_history
)
SELECT event_date AS date, symbol, count(*) AS row_count,
    count(*) FILTER (is_first) AS distinct_ticks,
    count(DISTINCT timestamp) FILTER (has_rival) AS conflicting_seconds,
    avg(price_usd) AS avg_price, avg(price_usd) FILTER (is_first) AS distinct_avg_price
FROM marked
GROUP BY 1, 2
