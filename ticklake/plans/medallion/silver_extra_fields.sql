WITH judged AS (
    SELECT *, coalesce(is_placed AND price_usd > 0 AND NOT isnan(price_usd), false) AS is_kept
    FROM bronze_ticks
),
own_columns AS (
    SELECT unnest(['symbol', 'price_usd', 'timestamp', 'ingest_time', 'event_time']) AS name
)
SELECT name AS column_name, (
    SELECT count(*) FROM judged WHERE is_kept AND (name <> 'ingest_time' OR ingest_time IS NOT NULL)
) AS filled_rows
FROM own_columns
UNION ALL
SELECT member.key, count(*) FILTER (is_kept AND member.type <> 'NULL')
FROM judged, json_each(object) member
WHERE member.key NOT IN (SELECT name FROM own_columns)
GROUP BY member.key
