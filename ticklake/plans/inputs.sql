WITH usable_history AS (
    SELECT *,
        strftime(epoch_ms(timestamp * 1000), '%Y-%m-%d') AS event_date,
        CASE WHEN strftime(try_cast(ingest_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ingest_time
            THEN left(ingest_time, 10) END AS ingest_date
    FROM raw_ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
),
second_prices AS (
    SELECT symbol, timestamp, max(price_usd) AS price_usd FROM usable_history GROUP BY ALL
),
five_minute_closes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar) AS bar_number
    FROM (
        SELECT symbol, timestamp // 300 * 300 AS bar, arg_max(price_usd, timestamp) AS close_price
        FROM second_prices GROUP BY ALL
    )
),
hourly_closes AS (
    SELECT symbol, timestamp // 3600 * 3600 AS bar, arg_max(price_usd, timestamp) AS close_price
    FROM second_prices GROUP BY ALL
),
hourly_ratios AS (
    SELECT this.symbol, this.bar, this.close_price / earlier.close_price AS ratio
    FROM hourly_closes this
    JOIN hourly_closes earlier ON earlier.symbol = this.symbol AND earlier.bar = this.bar - 3600
),
symbol_pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
        CASE WHEN min(a.ratio) < max(a.ratio) AND min(b.ratio) < max(b.ratio)
            THEN corr(ln(a.ratio), ln(b.ratio)) END AS correlation
    FROM hourly_ratios a JOIN hourly_ratios b ON a.bar = b.bar AND a.symbol < b.symbol
    GROUP BY 1, 2
),
topic_lines AS (
    SELECT *, replace(replace(text, chr(13), ' '), chr(10), ' ') AS line
    FROM (
        SELECT partition_id, message_offset, epoch_us(appended_at) AS arrival,
            nullif(try(decode(value)), '') AS text
        FROM topic_messages
    )
),
json_ticks AS (
    SELECT *,
        CASE WHEN json_type(object, '$.symbol') = 'VARCHAR' THEN object ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(object, '$.price_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> '$.price_usd' AS DOUBLE) END AS price_usd,
        CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> '$.timestamp' AS BIGINT) END AS timestamp,
        CASE WHEN json_type(object, '$.ingest_time') = 'VARCHAR'
            THEN object ->> '$.ingest_time' END AS ingest_time,
        CASE WHEN strftime(try_cast(ingest_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ingest_time
            THEN left(ingest_time, 10) END AS ingest_date,
        symbol IS NOT NULL AND timestamp IS NOT NULL AS is_placed,
        is_placed AND isfinite(price_usd) AND price_usd > 0 AS is_usable
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
        FROM (
            SELECT 'topic' AS origin, partition_id, message_offset, arrival, text FROM topic_lines
            UNION ALL BY NAME
            SELECT 'bronze' AS origin, partition_id, message_offset, file_path, line AS text
            FROM bronze_lines
        )
    )
),
topic_ticks AS (SELECT * FROM json_ticks WHERE origin = 'topic'),
bronze_ticks AS (SELECT * FROM json_ticks WHERE origin = 'bronze'),
punctual_ticks AS (
    SELECT * FROM topic_ticks
    WHERE is_usable AND arrival - timestamp * 1000000 BETWEEN 0 AND 59999999
),
window_contributions AS (
    SELECT symbol, price_usd, batch_id, timestamp // 60 * 60 - 60 * back AS start,
        coalesce(start + 300 <= newest_two_batches_ago - 60, false) AS is_dropped
    FROM topic_ticks
    JOIN (
        SELECT arrival // 86400000000 AS day, row_number() OVER (ORDER BY day) - 1 AS batch_id,
            max(max(timestamp)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                AS newest_two_batches_ago
        FROM topic_ticks GROUP BY day
    ) ON day = arrival // 86400000000, unnest(range(5)) AS minutes(back)
    WHERE timestamp IS NOT NULL
),
streamed_alerts AS (
    SELECT *, lag(price_usd) OVER (PARTITION BY symbol ORDER BY slot_start) AS previous_price
    FROM (
        SELECT epoch_ms(arrival // 30000000 * 30000) AS slot_start, symbol, timestamp, price_usd
        FROM topic_ticks
        WHERE is_placed AND isfinite(price_usd)
        QUALIFY row_number() OVER (
            PARTITION BY slot_start, symbol ORDER BY timestamp DESC, price_usd DESC
        ) = 1
    )
),
inspected_frames AS (
    SELECT *,
        upper(split_part(object ->> '$.stream', 'usdt', 1)) AS symbol,
        try_cast(trim(object ->> '$.data.c') AS DOUBLE) AS price_usd,
        try_cast(object ->> '$.data.E' AS BIGINT) // 1000 AS timestamp,
        strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d %H:%M:%S') AS ingest_time,
        CASE
            WHEN object IS NULL THEN 'not_json'
            WHEN json_type(object, '$.stream') IS DISTINCT FROM 'VARCHAR' THEN 'no_stream'
            WHEN json_type(object, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN price_usd IS NULL THEN 'bad_price'
            WHEN coalesce(json_type(object, '$.data.E'), '') NOT IN ('BIGINT', 'UBIGINT')
                THEN 'bad_time'
        END AS reason
    FROM (
        SELECT *, CASE WHEN try(json_type(frame)) = 'OBJECT' THEN frame END AS object
        FROM ticker_frames
    )
)
