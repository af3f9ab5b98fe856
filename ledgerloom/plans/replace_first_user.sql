-- The smallest-id document without a name key gets the body {"name": "Unknown"}.
SELECT doc_id,
       CASE WHEN doc_id = (SELECT min(doc_id) FROM user_docs WHERE json_type(body, '$.name') IS NULL)
            THEN '{"name": "Unknown"}' ELSE body END AS body
FROM user_docs
