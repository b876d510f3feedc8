WITH wanted AS (
    SELECT upper(split_part(stream_name, 'usdt', 1)) AS symbol, count(*) AS subscriptions,
        make_timestamp(epoch_us(min(subscribed_at))) AS subscribed_at
    FROM feed_subscriptions GROUP BY 1
),
received AS (
    SELECT symbol, count(*) AS ticks, max(max(timestamp)) OVER () - max(timestamp) AS age_seconds
    FROM usable_history GROUP BY 1
)
SELECT symbol, coalesce(subscriptions, 0) AS subscription_count, coalesce(ticks, 0) AS tick_count,
    subscribed_at, age_seconds,
    CASE
        WHEN subscriptions IS NULL THEN 'unlisted'
        WHEN ticks IS NULL THEN 'silent'
        WHEN age_seconds > 3600 THEN 'stale'
        ELSE 'live'
    END AS status
FROM wanted FULL JOIN received USING (symbol)
