WITH closes AS (
    SELECT symbol, timestamp // 86400 AS day, arg_max(price_usd, timestamp) AS price
    FROM second_prices GROUP BY 1, 2
),
changes AS (
    SELECT this.day, this.symbol, this.price AS close_price, earlier.price AS previous_close,
        (this.price - earlier.price) / earlier.price * 100 AS pct_change
    FROM closes this JOIN closes earlier ON earlier.symbol = this.symbol AND earlier.day = this.day - 1
)
SELECT strftime(epoch_ms(day * 86400000), '%Y-%m-%d') AS date,
    CASE WHEN pct_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
    (row_number() OVER (PARTITION BY day, side ORDER BY abs(pct_change) DESC, symbol))::INT AS place,
    symbol, close_price, previous_close, pct_change
FROM changes
WHERE pct_change <> 0
QUALIFY place <= 10
