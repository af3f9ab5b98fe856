-- Documents with a numeric age of at least 60 get segment "senior".
SELECT doc_id,
       CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(body, '$.age') AS DOUBLE) >= 60
            THEN CAST(json_merge_patch(body, '{"segment": "senior"}') AS VARCHAR) ELSE body END AS body
FROM user_docs
