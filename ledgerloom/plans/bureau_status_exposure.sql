-- Worst status per side, active exposure, restructured count, NPA and record count.
WITH acct AS (
    SELECT
        applicant_id,
        coalesce(self_indicator, false) AS is_own,
        account_status AS st,
        CASE account_status
            WHEN 'Closed Account' THEN 0 WHEN 'Closed' THEN 0 WHEN 'Cancelled' THEN 0
            WHEN 'Sold/Purchased' THEN 1
            WHEN 'Current Account' THEN 2 WHEN 'Active' THEN 2 WHEN 'Loan Approved - Not yet disbursed' THEN 2 WHEN 'Loan Submitted' THEN 2
            WHEN 'Delinquent' THEN 3
            WHEN 'Restructured' THEN 4 WHEN 'Restructured  and  Closed' THEN 4
            WHEN 'Settled' THEN 5
            WHEN 'Written Off' THEN 6 WHEN 'Post Write Off Closed' THEN 6 WHEN 'Post Write Off Settled' THEN 6
            WHEN 'Suit Filed' THEN 7 WHEN 'WILFUL DEFAULT' THEN 7 WHEN 'SUIT FILED (WILFUL DEFAULT)' THEN 7
            WHEN 'Loan Declined' THEN 8
        END AS rk,
        CAST(trunc(TRY_CAST(replace(current_balance, ',', '') AS DECIMAL(38, 6))) AS BIGINT) AS bal,
        CAST(trunc(TRY_CAST(replace(overdue_amount, ',', '') AS DECIMAL(38, 6))) AS BIGINT) AS overdue,
        list_max(list_transform(range(0, (length(dpd_history) + 2) // 3),
            lambda i: CASE WHEN regexp_full_match(substr(dpd_history, 1 + 3 * i, 3), '[0-9]{3}')
                           THEN CAST(substr(dpd_history, 1 + 3 * i, 3) AS INTEGER) END)) AS mx
    FROM bureau_accounts
),
agg AS (
    SELECT
        applicant_id,
        max(CASE WHEN is_own THEN rk END) AS rk_own,
        max(CASE WHEN NOT is_own THEN rk END) AS rk_oth,
        count(*) FILTER (WHERE st IS NOT NULL AND st NOT IN ('Closed', 'Settled', 'Cancelled', 'Written Off')) AS n_active,
        sum(bal) FILTER (WHERE st IS NOT NULL AND st NOT IN ('Closed', 'Settled', 'Cancelled', 'Written Off')) AS bal_active,
        count(*) FILTER (WHERE is_own AND st = 'Restructured') AS n_restr,
        coalesce(sum(CASE WHEN st IS DISTINCT FROM 'Closed' AND mx >= 90 THEN overdue END), 0) AS npa,
        count(*) AS n
    FROM acct
    GROUP BY applicant_id
)
SELECT
    applicant_id,
    ['Closed Account', 'Sold/Purchased', 'Current Account', 'Delinquent', 'Restructured', 'Settled', 'Written Off', 'Suit Filed', 'Loan Declined'][rk_own + 1] AS worst_status_own,
    ['Closed Account', 'Sold/Purchased', 'Current Account', 'Delinquent', 'Restructured', 'Settled', 'Written Off', 'Suit Filed', 'Loan Declined'][rk_oth + 1] AS worst_status_other,
    CAST(CASE WHEN n_active > 0 THEN bal_active END AS BIGINT) AS outstanding_balance,
    CAST(CASE WHEN n_active > 0 THEN n_active END AS BIGINT) AS active_loans,
    CAST(n_restr AS BIGINT) AS restructured_count,
    CAST(npa AS BIGINT) AS npa_amount,
    CASE WHEN npa > 0 THEN 'Yes' ELSE 'No' END AS npa_status,
    CAST(n AS BIGINT) AS record_count
FROM agg
