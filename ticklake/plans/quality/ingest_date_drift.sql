WITH both_clocks AS (
    SELECT *, ingest_date AS date, true AS by_ingest FROM usable_history
    UNION ALL
    SELECT *, event_date, false FROM usable_history
)
SELECT date, symbol,
    count(*) FILTER (by_ingest) AS ingest_ticks, count(*) FILTER (NOT by_ingest) AS event_ticks,
    count(*) FILTER (by_ingest AND ingest_date = event_date) AS shared_ticks,
    avg(price_usd) FILTER (by_ingest) AS ingest_avg,
    avg(price_usd) FILTER (NOT by_ingest) AS event_avg
FROM both_clocks
GROUP BY 1, 2
