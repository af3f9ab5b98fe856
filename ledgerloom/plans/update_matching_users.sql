-- Documents whose numeric debt exceeds their numeric balance get flag "review" and lose hobbies.
SELECT doc_id,
       CASE WHEN json_type(body, '$.debt') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract(body, '$.debt') AS DOUBLE) > CAST(json_extract(body, '$.balance') AS DOUBLE)
            THEN CAST(json_merge_patch(body, '{"flag": "review", "hobbies": null}') AS VARCHAR) ELSE body END AS body
FROM user_docs
