SELECT event_date AS date, symbol, count(*) AS tick_count,
    count(DISTINCT timestamp) AS covered_seconds
FROM usable_history
GROUP BY CUBE (event_date, symbol)
HAVING count(*) > 0
