-- Latest score pull per applicant as a JSON record with sorted keys; times in UTC with microseconds.
SELECT applicant_id,
       CAST(json_object('bureau_score', bureau_score,
                        'pulled_at', strftime(pulled_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) AS record
FROM (
    SELECT applicant_id, bureau_score, pulled_at,
           row_number() OVER (PARTITION BY applicant_id ORDER BY pulled_at DESC, bureau_score DESC NULLS LAST) AS rn
    FROM bureau_scores
) WHERE rn = 1
