WITH RECURSIVE averages AS (
    SELECT *, close_price AS ema_fast, close_price AS ema_slow, 0::DOUBLE AS signal
    FROM five_minute_closes WHERE bar_number = 1
    UNION ALL
    SELECT next.*,
        ema_fast + 2 / 13 * (next.close_price - ema_fast) AS fast,
        ema_slow + 2 / 27 * (next.close_price - ema_slow) AS slow,
        signal + 2 / 10 * (fast - slow - signal)
    FROM averages JOIN five_minute_closes next
        ON next.symbol = averages.symbol AND next.bar_number = averages.bar_number + 1
)
SELECT symbol, epoch_ms(bar * 1000) AS bar_start, close_price, ema_fast, ema_slow,
    CASE WHEN abs(ema_fast - ema_slow) < 1e-8 * ema_slow THEN 0 ELSE ema_fast - ema_slow END AS macd,
    CASE WHEN abs(signal) < 1e-8 * ema_slow THEN 0 ELSE signal END AS macd_signal
FROM averages
