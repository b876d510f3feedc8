WITH reports AS (
    SELECT * FROM second_prices
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY symbol, timestamp // 30)
),
alerts AS (
    SELECT *, (price_usd - lag(price_usd) OVER along) / lag(price_usd) OVER along * 100 AS pct_change
    FROM reports
    WINDOW along AS (PARTITION BY symbol ORDER BY timestamp)
    QUALIFY abs(pct_change) >= 0.5
),
followed AS (
    SELECT alerts.*, arg_min(later.price_usd, later.timestamp) AS later_price
    FROM alerts LEFT JOIN second_prices later ON later.symbol = alerts.symbol
        AND later.timestamp BETWEEN alerts.timestamp + 300 AND alerts.timestamp + 900
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN later_price IS NULL THEN 'unknown'
        WHEN later_price = price_usd THEN 'flat'
        WHEN sign(later_price - price_usd) = sign(pct_change) THEN 'continued'
        ELSE 'reversed'
    END AS outcome
FROM followed
