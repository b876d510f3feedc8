SELECT epoch_ms(start * 1000) AS window_start, symbol,
    count(*) FILTER (is_dropped) AS dropped_ticks,
    avg(price_usd) FILTER (NOT is_dropped) AS streamed_avg, avg(price_usd) AS repaired_avg
FROM window_contributions
GROUP BY start, symbol
HAVING bool_or(is_dropped)
