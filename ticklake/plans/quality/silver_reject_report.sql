SELECT partition_id,
    CASE
        WHEN object IS NULL THEN 'not_json'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN price_usd IS NULL OR isnan(price_usd) THEN 'no_price'
        WHEN price_usd <= 0 THEN 'not_positive'
        ELSE 'kept'
    END AS outcome,
    count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY partition_id) AS share
FROM bronze_ticks
GROUP BY 1, 2
