SELECT symbol, count(*) AS landed_lines,
    (
        SELECT count(DISTINCT start) FROM window_contributions windows
        WHERE windows.symbol IS NOT DISTINCT FROM ticks.symbol
    ) AS average_windows,
    count(DISTINCT arrival // 30000000) FILTER (is_placed AND isfinite(price_usd)) AS alerts
FROM topic_ticks ticks
WHERE text IS NOT NULL
GROUP BY symbol
