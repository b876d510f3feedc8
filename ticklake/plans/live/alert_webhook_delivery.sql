WITH worded AS (
    SELECT *, price_usd - previous_price AS diff,
        format('{}: ${:,.2f}, ', symbol, price_usd) AS opening,
        format('{:,.2f}', abs(diff)) AS change,
        format('{:.2f}', CASE WHEN previous_price = 0 THEN 0 ELSE diff / previous_price * 100 END)
            AS rate,
        format(', was ${:,.2f}', previous_price) AS closing
    FROM streamed_alerts
)
SELECT slot_start, symbol,
    CASE
        WHEN diff > 0 THEN opening || 'up +$' || change || ' (+' || rate || '%)' || closing
        WHEN diff < 0 THEN opening || 'down -$' || change || ' (' || rate || '%)' || closing
        WHEN diff = 0 THEN opening || 'flat (0.00%)' || closing
        ELSE format('{}: tracking started at ${:,.2f}', symbol, price_usd)
    END AS message
FROM worded
