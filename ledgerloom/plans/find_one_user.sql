-- The document with the smallest id among those with a numeric age of at least 60.
SELECT doc_id, body FROM user_docs
WHERE json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(body, '$.age') AS DOUBLE) >= 60
ORDER BY doc_id LIMIT 1
