-- Documents with a numeric age of at least 18 and a numeric balance above 50000.
SELECT CAST(count(*) AS BIGINT) AS n
FROM user_docs
WHERE json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(body, '$.age') AS DOUBLE) >= 18
  AND json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(body, '$.balance') AS DOUBLE) > 50000
