-- Years of credit history, record count and the latest bureau score per applicant.
WITH acct AS (
    SELECT
        applicant_id,
        CASE
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d-%m-%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(
                substr(date_reported, 1, 6) || CASE WHEN CAST(substr(date_reported, 7, 2) AS INTEGER) < 69 THEN '20' ELSE '19' END
                || substr(date_reported, 7, 2), '%d-%m-%Y') AS DATE)
        END AS reported_on
    FROM bureau_accounts
),
card AS (
    SELECT applicant_id, CAST(2025 - year(min(reported_on)) AS INTEGER) AS credit_history_years, CAST(count(*) AS BIGINT) AS record_count
    FROM acct GROUP BY applicant_id
),
latest AS (
    SELECT applicant_id, bureau_score FROM (
        SELECT applicant_id, bureau_score,
               row_number() OVER (PARTITION BY applicant_id ORDER BY pulled_at DESC, bureau_score DESC NULLS LAST) AS rn
        FROM bureau_scores
    ) WHERE rn = 1
)
SELECT card.applicant_id, credit_history_years, record_count, bureau_score
FROM card LEFT JOIN latest ON card.applicant_id = latest.applicant_id
