-- The collection plus three inserted documents.
SELECT doc_id, body FROM user_docs
UNION ALL SELECT -1, '{"name": "Nova Test", "age": 30}'
UNION ALL SELECT -2, '{"name": "Kip Test", "hobbies": ["chess"]}'
UNION ALL SELECT -3, '{"address": {"street": "1 Test Road"}}'
