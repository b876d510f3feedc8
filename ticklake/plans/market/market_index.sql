SELECT *, 100 * product(median_ratio) OVER (ORDER BY hour_start) AS index_level
FROM (
    SELECT epoch_ms(bar * 1000) AS hour_start,
        count(*) FILTER (ratio > 1) AS rising, count(*) FILTER (ratio < 1) AS falling,
        count(*) FILTER (ratio = 1) AS unchanged, median(ratio) AS median_ratio
    FROM hourly_ratios GROUP BY 1
)
