WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT doc_id, unnest(range(octet_length(bytes))) AS place,
        unnest([bytes[i + 1:i + 50] FOR i IN range(octet_length(bytes))]) AS content
    FROM texts
), judged AS (
    SELECT doc_id, place, hex(content[1:1]) AS byte,
        octet_length(content) = 50 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (own ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
