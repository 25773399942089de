WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT * FROM benchmark)
), sought AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([
               array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))
           ]) AS quote
    FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), offered AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([
               array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)
           ]) AS quote
    FROM split JOIN (SELECT DISTINCT size FROM sought) ON size <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, CAST(item_id AS TEXT) AS item, unnest(range(place, place + size)) AS word
    FROM offered JOIN sought USING (size, quote)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
