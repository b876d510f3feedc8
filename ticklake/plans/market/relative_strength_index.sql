WITH RECURSIVE moves AS (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY bar) AS move
    FROM five_minute_closes
),
averages AS (
    SELECT symbol, max(bar_number) AS bar_number,
        avg(greatest(move, 0)) AS gain, avg(greatest(-move, 0)) AS loss
    FROM moves WHERE bar_number BETWEEN 2 AND 15
    GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT moves.symbol, moves.bar_number,
        gain * 13 / 14 + greatest(move, 0) / 14, loss * 13 / 14 + greatest(-move, 0) / 14
    FROM averages JOIN moves
        ON moves.symbol = averages.symbol AND moves.bar_number = averages.bar_number + 1
)
SELECT symbol, epoch_ms(bar * 1000) AS bar_start, close_price,
    CASE WHEN gain + loss = 0 THEN 50 ELSE 100 * gain / (gain + loss) END AS rsi
FROM averages JOIN moves USING (symbol, bar_number)
