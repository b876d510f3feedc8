WITH judged AS (
    SELECT max(timestamp) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - timestamp AS lateness
    FROM topic_ticks
    WHERE timestamp IS NOT NULL
),
counted AS (
    SELECT delay::BIGINT AS delay_seconds,
        (SELECT count(*) FROM judged WHERE lateness > delay) AS late_ticks
    FROM unnest([0, 10, 60, 300, 3600, 86400]) AS delays(delay)
)
SELECT *, late_ticks / (SELECT nullif(count(*), 0) FROM judged) AS late_share FROM counted
