-- Latest score pull per applicant (ties: larger score, NULL lowest).
SELECT applicant_id, bureau_score, pulled_at FROM (
    SELECT applicant_id, bureau_score, pulled_at,
           row_number() OVER (PARTITION BY applicant_id ORDER BY pulled_at DESC, bureau_score DESC NULLS LAST) AS rn
    FROM bureau_scores
) WHERE rn = 1
