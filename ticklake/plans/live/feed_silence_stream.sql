WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS pause
    FROM punctual_ticks
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY symbol ORDER BY timestamp) AS session
    FROM marked
)
SELECT symbol, epoch_ms(max(timestamp) * 1000) AS silent_from,
    epoch_ms(min(timestamp) * 1000) AS active_from, count(*) AS tick_count,
    last(price_usd ORDER BY timestamp, price_usd) AS last_price
FROM numbered
GROUP BY symbol, session
HAVING max(timestamp) + 360 <= (SELECT max(timestamp) FROM punctual_ticks)
