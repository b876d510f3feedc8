SELECT event_date AS date, symbol,
    CASE WHEN max(timestamp) // 86400 > (SELECT max(timestamp) // 86400 - 7 FROM usable_history)
        THEN 'ticks' ELSE 'bars' END AS tier,
    CASE WHEN max(timestamp) // 86400 > (SELECT max(timestamp) // 86400 - 7 FROM usable_history)
        THEN count(*) ELSE count(DISTINCT timestamp // 60) END AS stored_rows,
    count(*) AS tick_count,
    max(price_usd) AS high_price, min(price_usd) AS low_price, avg(price_usd) AS avg_price
FROM usable_history
GROUP BY 1, 2
