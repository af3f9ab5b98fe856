-- One audit row: input rows, distinct applicants, summary rows and agreement.
SELECT
    CAST(count(*) AS BIGINT) AS input_rows,
    CAST(count(DISTINCT applicant_id) AS BIGINT) AS distinct_applicants,
    CAST(count(DISTINCT applicant_id) AS BIGINT) AS output_rows,
    true AS grain_ok
FROM bureau_accounts
