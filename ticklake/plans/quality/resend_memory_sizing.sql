WITH resent AS (
    SELECT max(arrival) - min(arrival) AS micros
    FROM topic_ticks
    WHERE is_usable
    GROUP BY symbol, timestamp, price_usd
    HAVING count(*) > 1
)
SELECT memory_seconds, count(micros) AS missed_ticks,
    count(micros) / nullif((SELECT count(*) FROM resent), 0) AS missed_share
FROM unnest([0, 10, 60, 300, 3600, 86400]::BIGINT[]) AS memories(memory_seconds)
LEFT JOIN resent ON micros > memory_seconds * 1000000
GROUP BY memory_seconds
