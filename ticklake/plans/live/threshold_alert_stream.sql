WITH RECURSIVE in_order AS (
    SELECT partition_id, message_offset, symbol, timestamp, price_usd, row_number() OVER so_far AS turn
    FROM topic_ticks
    WHERE is_usable
    WINDOW so_far AS (PARTITION BY symbol ORDER BY arrival, partition_id, message_offset)
    QUALIFY timestamp = max(timestamp) OVER so_far
),
reports AS (
    SELECT *, NULL::DOUBLE AS previous_price FROM in_order WHERE turn = 1
    UNION ALL
    SELECT later.*, reports.price_usd
    FROM reports JOIN in_order later ON later.symbol = reports.symbol AND later.turn > reports.turn
    WHERE abs((later.price_usd - reports.price_usd) / reports.price_usd * 100) >= 1
    QUALIFY row_number() OVER (PARTITION BY later.symbol ORDER BY later.turn) = 1
)
SELECT * EXCLUDE (turn), (price_usd - previous_price) / previous_price * 100 AS pct_change
FROM reports
