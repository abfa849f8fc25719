SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW equals AS (PARTITION BY content)
