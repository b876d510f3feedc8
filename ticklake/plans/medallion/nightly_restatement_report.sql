WITH both_runs AS (
    SELECT *, true AS is_old FROM bronze_ticks
    UNION ALL
    SELECT *, false FROM topic_ticks
    UNION ALL
    SELECT *, false FROM bronze_ticks ANTI JOIN topic_messages USING (partition_id, message_offset)
)
SELECT ingest_date AS date, symbol,
    count(*) FILTER (is_old) AS old_ticks, avg(price_usd) FILTER (is_old) AS old_avg,
    count(*) FILTER (NOT is_old) AS new_ticks, avg(price_usd) FILTER (NOT is_old) AS new_avg,
    CASE
        WHEN old_ticks = 0 THEN 'added'
        WHEN new_ticks = 0 THEN 'removed'
        WHEN old_ticks != new_ticks THEN 'restated'
        WHEN old_avg != new_avg AND abs(old_avg - new_avg) > 1e-9 * least(old_avg, new_avg)
            THEN 'restated'
        ELSE 'unchanged'
    END AS outcome
FROM both_runs
WHERE is_placed AND price_usd > 0 AND NOT isnan(price_usd)
GROUP BY 1, 2
