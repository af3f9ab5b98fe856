-- Document-store predicate results with null and absent semantics.
WITH u AS (
    SELECT
        doc_id,
        json_type(body, '$.age') AS age_t,
        CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.age') AS DOUBLE) END AS age,
        json_type(body, '$.debt') AS debt_t,
        CASE WHEN json_type(body, '$.debt') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.debt') AS DOUBLE) END AS debt,
        json_type(body, '$.balance') AS bal_t,
        CASE WHEN json_type(body, '$.debt') IS NULL OR json_type(body, '$.debt') = 'NULL' THEN 1
             WHEN json_type(body, '$.debt') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 2
             WHEN json_type(body, '$.debt') = 'VARCHAR' THEN 3 WHEN json_type(body, '$.debt') = 'OBJECT' THEN 4
             WHEN json_type(body, '$.debt') = 'ARRAY' THEN 5 ELSE 8 END AS debt_rank,
        CASE WHEN json_type(body, '$.balance') IS NULL OR json_type(body, '$.balance') = 'NULL' THEN 1
             WHEN json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 2
             WHEN json_type(body, '$.balance') = 'VARCHAR' THEN 3 WHEN json_type(body, '$.balance') = 'OBJECT' THEN 4
             WHEN json_type(body, '$.balance') = 'ARRAY' THEN 5 ELSE 8 END AS bal_rank,
        json_extract_string(body, '$.debt') AS debt_text,
        json_extract_string(body, '$.balance') AS bal_text,
        CASE WHEN json_type(body, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.balance') AS DOUBLE) END AS bal,
        json_type(body, '$.address') = 'OBJECT' AND json_type(body, '$.address.zip') IS NOT NULL AS zip_exists
    FROM user_docs
)
SELECT
    doc_id,
    age_t IS NOT NULL AS age_exists,
    coalesce(age = 26, false) AS age_eq_26,
    NOT coalesce(age = 26, false) AS age_ne_26,
    coalesce(age IN (26, 30), false) AS age_in_26_30,
    NOT coalesce(age IN (26, 30), false) AS age_nin_26_30,
    coalesce(age <= 10, false) AS age_lte_10,
    NOT coalesce(age <= 10, false) AS not_age_lte_10,
    -- Cross-type order as a document store compares: null/absent < numbers < text < objects < arrays.
    coalesce(CASE WHEN debt_rank <> bal_rank THEN debt_rank > bal_rank
                  WHEN debt_rank = 2 THEN debt > bal
                  WHEN debt_rank = 3 THEN debt_text > bal_text
                  ELSE false END, false) AS debt_gt_balance,
    coalesce(zip_exists, false) AS zip_exists,
    coalesce(age <= 10, false) OR coalesce(debt > 100000, false) AS young_or_indebted
FROM u
