SELECT epoch_ms(start * 1000) AS window_start, epoch_ms((start + 300) * 1000) AS window_end,
    symbol, avg(price_usd) AS avg_price
FROM window_contributions
GROUP BY start, symbol
