SELECT epoch_ms(lag(timestamp) OVER in_time * 1000) AS gap_start,
    epoch_ms(timestamp * 1000) AS gap_end,
    timestamp - lag(timestamp) OVER in_time AS gap_seconds
FROM usable_history
WINDOW in_time AS (ORDER BY timestamp)
QUALIFY gap_seconds > 300
