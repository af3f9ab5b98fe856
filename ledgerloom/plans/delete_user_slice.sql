-- The collection without its third to fifth documents in id order.
SELECT doc_id, body FROM (
    SELECT row_number() OVER (ORDER BY doc_id) AS position, doc_id, body FROM user_docs
) WHERE NOT (position > 2 AND position <= 5)
