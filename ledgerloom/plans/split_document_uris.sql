-- Bucket and object key of each sanction-letter URI.
SELECT loan_id,
       regexp_extract(sanction_letter_uri, '^[A-Za-z0-9+.-]+://([^/?#]*)', 1) AS bucket,
       regexp_extract(sanction_letter_uri, '^[A-Za-z0-9+.-]+://[^/?#]*/([^?#]*)', 1) AS object_key
FROM disbursements WHERE sanction_letter_uri IS NOT NULL
