-- Numeric or absent balances grow by 100; null and text balances stay.
SELECT doc_id,
       CASE WHEN json_type(body, '$.balance') IS NULL
                 THEN CAST(json_merge_patch(body, '{"balance": 100}') AS VARCHAR)
            WHEN json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN CAST(json_merge_patch(body, json_object('balance', CAST(json_extract(body, '$.balance') AS DOUBLE) + 100)) AS VARCHAR)
            ELSE body END AS body
FROM user_docs
