-- Documents whose hobbies is an empty array lose the key.
SELECT doc_id,
       CASE WHEN json_type(body, '$.hobbies') = 'ARRAY' AND json_array_length(body, '$.hobbies') = 0
            THEN CAST(json_merge_patch(body, '{"hobbies": null}') AS VARCHAR) ELSE body END AS body
FROM user_docs
