WITH ranges AS (
    SELECT *, count(*) OVER day AS seconds,
        max(price_usd) OVER day AS prior_high, min(price_usd) OVER day AS prior_low
    FROM second_prices
    WINDOW day AS (
        PARTITION BY symbol ORDER BY timestamp RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, timestamp, price_usd,
    CASE WHEN price_usd > prior_high THEN 'high' ELSE 'low' END AS side, prior_high, prior_low
FROM ranges
WHERE seconds >= 10 AND price_usd NOT BETWEEN prior_low AND prior_high
