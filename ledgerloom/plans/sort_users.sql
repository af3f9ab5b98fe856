-- Position of every document by age descending: text above numbers above null/absent, ties by id.
SELECT CAST(row_number() OVER (ORDER BY
        CASE WHEN json_type(body, '$.age') = 'VARCHAR' THEN 3
             WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 2 ELSE 1 END DESC,
        CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.age') AS DOUBLE) END DESC NULLS LAST,
        CASE WHEN json_type(body, '$.age') = 'VARCHAR' THEN json_extract_string(body, '$.age') END DESC NULLS LAST,
        doc_id) AS BIGINT) AS position,
    doc_id
FROM user_docs
