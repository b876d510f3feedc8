WITH busiest AS (
    SELECT symbol FROM usable_history GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
),
base AS (SELECT * FROM second_prices WHERE symbol = (FROM busiest))
SELECT other.symbol, other.timestamp, other.price_usd, (FROM busiest) AS base_symbol,
    CASE WHEN other.timestamp - base.timestamp <= 300 THEN base.timestamp END AS base_timestamp,
    CASE WHEN other.timestamp - base.timestamp <= 300 THEN base.price_usd END AS base_price,
    other.price_usd / base_price AS rate
FROM second_prices other ASOF LEFT JOIN base ON other.timestamp >= base.timestamp
WHERE other.symbol <> (FROM busiest)
