WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), phrases AS (
    SELECT item_id::VARCHAR AS item,
        unnest([words[i + 1:i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
        unnest([words[i + 1:i + size] FOR i IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS size FROM phrases)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
    FROM windows JOIN phrases USING (phrase), unnest(range(start, start + len(phrase))) AS t(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
