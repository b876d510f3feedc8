SELECT symbol, epoch_ms(bar * 1000) AS bar_start, close_price,
    avg(close_price) OVER recent AS middle_band,
    middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
    middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM five_minute_closes
WINDOW recent AS (PARTITION BY symbol ORDER BY bar ROWS 19 PRECEDING)
QUALIFY bar_number >= 20
