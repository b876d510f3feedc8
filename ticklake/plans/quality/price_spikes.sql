SELECT *, quantile_disc(price_usd, 0.5) OVER hour AS median_price, price_usd / median_price AS ratio
FROM (SELECT DISTINCT symbol, timestamp, price_usd FROM usable_history)
WINDOW hour AS (PARTITION BY symbol, timestamp // 3600)
QUALIFY count(*) OVER hour >= 5 AND (ratio > 1.1 OR ratio < 0.9)
