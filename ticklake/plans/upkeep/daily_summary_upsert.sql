WITH new_dates AS (
    SELECT DISTINCT ingest_date FROM usable_history ORDER BY ingest_date DESC NULLS LAST LIMIT 3
),
marked AS (
    SELECT *, coalesce(ingest_date IN (FROM new_dates), false) AS is_new FROM usable_history
)
SELECT event_date AS date, symbol, max(price_usd) AS high_price, min(price_usd) AS low_price,
    avg(price_usd) AS avg_price, count(*) AS tick_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'untouched' END
        AS outcome
FROM marked
GROUP BY 1, 2
