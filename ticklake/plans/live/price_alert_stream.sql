SELECT *, price_usd - previous_price AS diff,
    CASE WHEN previous_price = 0 THEN 0 ELSE diff / previous_price * 100 END AS pct_change,
    CASE WHEN diff > 0 THEN 'up' WHEN diff < 0 THEN 'down' WHEN diff = 0 THEN 'flat' ELSE 'start' END
        AS trend
FROM streamed_alerts
