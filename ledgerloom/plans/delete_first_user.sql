-- The collection without the smallest-id document whose numeric age is above 80.
SELECT doc_id, body FROM user_docs
WHERE doc_id IS DISTINCT FROM (
    SELECT min(doc_id) FROM user_docs
    WHERE json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(body, '$.age') AS DOUBLE) > 80
)
