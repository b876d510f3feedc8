SELECT symbol, timestamp, price_usd,
    min(ingest_time) FILTER (ingest_date IS NOT NULL) AS ingest_time,
    epoch_ms(timestamp * 1000) AS event_time,
    CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS origin
FROM json_ticks
WHERE is_usable
GROUP BY 1, 2, 3
