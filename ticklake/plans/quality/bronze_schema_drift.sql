WITH members AS (
    SELECT file_path, member.key AS field_name,
        CASE member.type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'float'
            ELSE lower(member.type)
        END AS json_type
    FROM bronze_ticks, json_each(object) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY file_path, message_offset, member.key)
)
SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
    (field_name, json_type) IN (
        ('symbol', 'string'), ('price_usd', 'integer'), ('price_usd', 'float'),
        ('timestamp', 'integer'), ('ingest_time', 'string')
    ) AS expected
FROM members
GROUP BY 1, 2
