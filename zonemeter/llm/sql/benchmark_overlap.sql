WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
runs AS (
    SELECT is_item, id, row_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc.row_id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.size)) AS word
        FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
