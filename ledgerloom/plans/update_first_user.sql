-- The smallest-id document whose age holds null gets age 0.
SELECT doc_id,
       CASE WHEN doc_id = (SELECT min(doc_id) FROM user_docs WHERE json_type(body, '$.age') = 'NULL')
            THEN CAST(json_merge_patch(body, '{"age": 0}') AS VARCHAR) ELSE body END AS body
FROM user_docs
