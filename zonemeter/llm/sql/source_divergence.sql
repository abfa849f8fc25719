WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
smoothed AS (
    SELECT lang, source, term, count(doc)::HUGEINT + 5 AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
),
shares AS (SELECT *, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang, source) AS p FROM smoothed),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n - 5) + 5 AS n FROM smoothed GROUP BY ALL)
),
items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM sources one
    JOIN sources other ON other.lang = one.lang AND other.source <> one.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN lang_shares USING (lang, term) WHERE n > 5 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
