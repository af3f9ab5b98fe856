-- Lifetime and recent worst days past due per side, as of 2025-01-15.
WITH acct AS (
    SELECT
        applicant_id,
        coalesce(self_indicator, false) AS is_own,
        CASE
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d-%m-%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(
                substr(date_reported, 1, 6) || CASE WHEN CAST(substr(date_reported, 7, 2) AS INTEGER) < 69 THEN '20' ELSE '19' END
                || substr(date_reported, 7, 2), '%d-%m-%Y') AS DATE)
        END AS reported_on,
        list_transform(range(0, (length(dpd_history) + 2) // 3),
            lambda i: CASE WHEN regexp_full_match(substr(dpd_history, 1 + 3 * i, 3), '[0-9]{3}')
                           THEN CAST(substr(dpd_history, 1 + 3 * i, 3) AS INTEGER) END) AS vals
    FROM bureau_accounts
),
aged AS (
    SELECT *, CAST(trunc(datediff('day', reported_on, DATE '2025-01-15') / 30.436875) AS INTEGER) AS age
    FROM acct
),
per AS (
    SELECT
        applicant_id, is_own, vals,
        list_max(vals) AS mx,
        CASE WHEN reported_on IS NOT NULL THEN list_max(list_slice(vals, 1, greatest(2 - greatest(age, 0), 0))) END AS h2,
        CASE WHEN reported_on IS NOT NULL THEN list_max(list_slice(vals, 1, greatest(3 - greatest(age, 0), 0))) END AS h3,
        CASE WHEN reported_on IS NOT NULL THEN list_max(list_slice(vals, 1, greatest(6 - greatest(age, 0), 0))) END AS h6,
        CASE WHEN reported_on IS NOT NULL THEN list_max(list_slice(vals, 1, greatest(12 - greatest(age, 0), 0))) END AS h12,
        CASE WHEN reported_on IS NOT NULL THEN list_max(list_slice(vals, 1, greatest(24 - greatest(age, 0), 0))) END AS h24,
        len(list_filter(vals, lambda x: x > 30)) AS over30,
        len(list_filter(vals, lambda x: x > 0)) > 0 AS irregular
    FROM aged
)
SELECT
    applicant_id,
    coalesce(max(CASE WHEN is_own THEN mx END), 0) AS max_dpd_own,
    coalesce(max(CASE WHEN NOT is_own THEN mx END), 0) AS max_dpd_other,
    coalesce(max(mx), 0) AS max_dpd_all,
    coalesce(max(CASE WHEN is_own THEN h2 END), 0) AS max_dpd_2m_own,
    coalesce(max(CASE WHEN NOT is_own THEN h2 END), 0) AS max_dpd_2m_other,
    coalesce(max(CASE WHEN is_own THEN h3 END), 0) AS max_dpd_3m_own,
    coalesce(max(CASE WHEN NOT is_own THEN h3 END), 0) AS max_dpd_3m_other,
    coalesce(max(CASE WHEN is_own THEN h6 END), 0) AS max_dpd_6m_own,
    coalesce(max(CASE WHEN NOT is_own THEN h6 END), 0) AS max_dpd_6m_other,
    coalesce(max(CASE WHEN is_own THEN h12 END), 0) AS max_dpd_12m_own,
    coalesce(max(CASE WHEN NOT is_own THEN h12 END), 0) AS max_dpd_12m_other,
    coalesce(max(CASE WHEN is_own THEN h24 END), 0) AS max_dpd_24m_own,
    coalesce(max(CASE WHEN NOT is_own THEN h24 END), 0) AS max_dpd_24m_other,
    CAST(coalesce(sum(CASE WHEN is_own THEN over30 END), 0) AS BIGINT) AS months_over_30_own,
    CAST(count(*) FILTER (WHERE is_own AND coalesce(irregular, false)) AS BIGINT) AS irregular_loans
FROM per
GROUP BY applicant_id
