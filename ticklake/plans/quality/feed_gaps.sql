WITH gaps AS (
    SELECT symbol, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS since, timestamp
    FROM second_prices
    QUALIFY timestamp - since > 300
),
outages AS (
    SELECT lag(timestamp) OVER (ORDER BY timestamp) AS since, timestamp
    FROM second_prices
    QUALIFY timestamp - since > 300
)
SELECT symbol, epoch_ms(since * 1000) AS gap_start, epoch_ms(timestamp * 1000) AS gap_end,
    timestamp - since AS gap_seconds,
    (
        SELECT coalesce(sum(outages.timestamp - outages.since), 0)::BIGINT FROM outages
        WHERE outages.since >= gaps.since AND outages.timestamp <= gaps.timestamp
    ) AS outage_seconds
FROM gaps
