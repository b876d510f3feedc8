WITH spellings AS (
    SELECT symbol, lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS asset,
        count(*) AS tick_count, epoch_ms(max(timestamp) * 1000) AS last_seen
    FROM usable_history
    GROUP BY symbol
)
SELECT symbol,
    first_value(symbol) OVER (PARTITION BY asset ORDER BY tick_count DESC, symbol) AS usual_symbol,
    tick_count, tick_count / sum(tick_count) OVER (PARTITION BY asset) AS share, last_seen
FROM spellings
QUALIFY symbol <> usual_symbol
