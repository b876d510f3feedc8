WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([md5(words[i + 1:i + 50]::VARCHAR) FOR i IN range(len(words))]) AS content
    FROM texts
), judged AS (
    SELECT *, place + 50 <= size AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
