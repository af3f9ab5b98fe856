-- The collection without documents whose balance is the number 0.
SELECT doc_id, body FROM user_docs
WHERE NOT coalesce(json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(body, '$.balance') AS DOUBLE) = 0, false)
