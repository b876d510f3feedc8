WITH moves AS (
    SELECT *, ln(close_price / lag(close_price) OVER (PARTITION BY symbol, bar // 86400 ORDER BY bar))
        AS move
    FROM five_minute_closes
)
SELECT strftime(epoch_ms(bar * 1000), '%Y-%m-%d') AS date, symbol, count(*) AS return_count,
    sqrt(sum(move * move)) AS volatility, sqrt(sum(least(move, 0) ^ 2)) AS downside_volatility
FROM moves
WHERE move IS NOT NULL
GROUP BY 1, 2
