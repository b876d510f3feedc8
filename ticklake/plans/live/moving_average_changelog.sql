SELECT DISTINCT batch_id,
    epoch_ms(start * 1000) AS window_start, epoch_ms((start + 300) * 1000) AS window_end, symbol,
    avg(price_usd) OVER (PARTITION BY start, symbol ORDER BY batch_id) AS avg_price
FROM window_contributions
WHERE NOT is_dropped
