-- Worst delinquency per side and non-performing amount per applicant.
WITH acct AS (
    SELECT
        applicant_id,
        coalesce(self_indicator, false) AS is_own,
        account_status,
        CAST(trunc(TRY_CAST(replace(overdue_amount, ',', '') AS DECIMAL(38, 6))) AS BIGINT) AS overdue,
        list_max(list_transform(
            range(0, (length(dpd_history) + 2) // 3),
            lambda i: CASE WHEN regexp_full_match(substr(dpd_history, 1 + 3 * i, 3), '[0-9]{3}')
                      THEN CAST(substr(dpd_history, 1 + 3 * i, 3) AS INTEGER) END
        )) AS max_dpd
    FROM bureau_accounts
)
SELECT
    applicant_id,
    coalesce(max(CASE WHEN is_own THEN max_dpd END), 0) AS max_dpd_own,
    coalesce(max(CASE WHEN NOT is_own THEN max_dpd END), 0) AS max_dpd_other,
    CAST(coalesce(sum(CASE WHEN account_status IS DISTINCT FROM 'Closed' AND max_dpd >= 90 THEN overdue END), 0) AS BIGINT) AS npa_amount,
    CASE WHEN coalesce(sum(CASE WHEN account_status IS DISTINCT FROM 'Closed' AND max_dpd >= 90 THEN overdue END), 0) > 0
         THEN 'Yes' ELSE 'No' END AS npa_status
FROM acct
GROUP BY applicant_id
