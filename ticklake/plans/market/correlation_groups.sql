WITH RECURSIVE strong AS (
    SELECT symbol_a, symbol_b FROM symbol_pairs WHERE shared_hours >= 24 AND correlation >= 0.75
),
links AS (SELECT symbol_a, symbol_b FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
reachable AS (
    SELECT DISTINCT symbol, symbol AS other FROM usable_history
    UNION
    SELECT symbol, symbol_b FROM reachable JOIN links ON symbol_a = other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE symbol_a = symbol) AS link_count
FROM reachable
GROUP BY symbol
