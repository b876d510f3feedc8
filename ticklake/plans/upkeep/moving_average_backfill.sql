SELECT epoch_ms((timestamp // 60 - back) * 60000) AS window_start,
    epoch_ms((timestamp // 60 - back + 5) * 60000) AS window_end,
    symbol, avg(price_usd) AS avg_price, count(*) AS tick_count
FROM usable_history, unnest(range(5)) AS minutes(back)
GROUP BY 1, 2, 3
