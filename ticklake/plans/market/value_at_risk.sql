WITH losses AS (
    SELECT this.symbol, this.bar,
        (earlier.close_price - this.close_price) / earlier.close_price AS loss
    FROM hourly_closes this
    JOIN hourly_closes earlier ON earlier.symbol = this.symbol AND earlier.bar = this.bar - 3600
),
ranked AS (
    SELECT *, list_reverse_sort(list(loss) OVER recent) AS worst
    FROM losses
    WINDOW recent AS (PARTITION BY symbol ORDER BY bar ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, epoch_ms(bar * 1000) AS hour_start, loss, worst[5] AS value_at_risk,
    list_avg(worst[1:5]) AS expected_shortfall, loss > worst[5] AS breached
FROM ranked
WHERE len(worst) = 100
