-- Typed columns read from the user collection's JSON bodies.
SELECT
    doc_id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.age') AS BIGINT) END AS age,
    json_type(body, '$.age') IS NOT NULL AS age_present,
    CASE WHEN json_type(body, '$.address.street') = 'VARCHAR' THEN json_extract_string(body, '$.address.street') END AS street,
    CASE WHEN json_type(body, '$.address.zip') = 'VARCHAR' THEN json_extract_string(body, '$.address.zip') END AS zip,
    CASE WHEN json_type(body, '$.debt') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.debt') AS DOUBLE) END AS debt,
    CASE WHEN json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.balance') AS BIGINT) END AS balance,
    CASE WHEN json_type(body, '$.hobbies') = 'ARRAY' THEN
        list_transform(
            list_filter(CAST(json_extract(body, '$.hobbies') AS JSON[]), lambda x: json_type(x) = 'VARCHAR'),
            lambda x: json_extract_string(x, '$'))
    END AS hobbies
FROM user_docs
