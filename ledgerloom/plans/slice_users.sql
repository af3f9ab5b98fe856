-- Third to fifth documents in id order with their positions.
SELECT position, doc_id, body FROM (
    SELECT CAST(row_number() OVER (ORDER BY doc_id) AS BIGINT) AS position, doc_id, body FROM user_docs
) WHERE position > 2 AND position <= 5
