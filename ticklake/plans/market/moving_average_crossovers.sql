WITH averages AS (
    SELECT symbol, bar,
        avg(close_price) OVER (PARTITION BY symbol ORDER BY bar ROWS 4 PRECEDING) AS fast_avg,
        avg(close_price) OVER (PARTITION BY symbol ORDER BY bar ROWS 19 PRECEDING) AS slow_avg
    FROM five_minute_closes
    QUALIFY bar_number >= 20
)
SELECT symbol, epoch_ms(bar * 1000) AS bar_start,
    CASE WHEN fast_avg > slow_avg THEN 'above' ELSE 'below' END AS side, fast_avg, slow_avg
FROM averages
WHERE abs(fast_avg - slow_avg) > 1e-9 * slow_avg
QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY bar)
