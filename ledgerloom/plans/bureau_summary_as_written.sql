-- The 46-column summary reproducing the older report's literal behaviour, as of 2025-01-15.
WITH acct AS (
    SELECT
        applicant_id,
        coalesce(self_indicator, false) AS is_own,
        write_off_amount,
        account_status AS st,
        dpd_history AS h,
        CASE
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d-%m-%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(
                substr(date_reported, 1, 6) || CASE WHEN CAST(substr(date_reported, 7, 2) AS INTEGER) < 69 THEN '20' ELSE '19' END
                || substr(date_reported, 7, 2), '%d-%m-%Y') AS DATE)
        END AS reported_on,
        list_transform(range(0, (length(status_history) + 2) // 3), lambda i: substr(status_history, 1 + 3 * i, 3)) AS stok,
        -- DPD tokens with the not-reported sentinels spelt as the older report compared them.
        list_transform(range(0, (length(dpd_history) + 2) // 3), lambda i:
            CASE substr(dpd_history, 1 + 3 * i, 3) WHEN 'DDD' THEN '-100' WHEN 'XXX' THEN '-200'
                 ELSE substr(dpd_history, 1 + 3 * i, 3) END) AS spelt,
        list_transform(range(0, (length(dpd_history) + 2) // 3),
            lambda i: CASE WHEN regexp_full_match(substr(dpd_history, 1 + 3 * i, 3), '[0-9]{3}')
                           THEN CAST(substr(dpd_history, 1 + 3 * i, 3) AS INTEGER) END) AS vals,
        CAST(trunc(TRY_CAST(replace(current_balance, ',', '') AS DECIMAL(38, 6))) AS BIGINT) AS bal,
        CAST(trunc(TRY_CAST(replace(overdue_amount, ',', '') AS DECIMAL(38, 6))) AS BIGINT) AS overdue,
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
        END AS rk
    FROM bureau_accounts
),
per AS (
    SELECT *,
        CAST(trunc(datediff('day', reported_on, DATE '2025-01-15') / 30.436875) AS INTEGER) AS age,
        CASE WHEN list_contains(stok, 'S06') THEN list_position(stok, 'S06') - 1 END AS k_wo,
        CASE WHEN list_contains(stok, 'S16') THEN list_position(stok, 'S16') - 1
             WHEN list_contains(stok, 'S23') THEN list_position(stok, 'S23') - 1 END AS k_sf,
        CASE WHEN list_contains(stok, 'S18') THEN list_position(stok, 'S18') - 1 END AS k_rs,
        CASE WHEN list_contains(stok, 'S19') THEN list_position(stok, 'S19') - 1 END AS k_st,
        CASE WHEN list_contains(stok, 'S22') THEN list_position(stok, 'S22') - 1 END AS k_wd,
        TRY_CAST(list_max(list_filter(spelt, lambda t: regexp_full_match(t, '([0-9]{3}|-100|-200)'))) AS INTEGER) AS mx
    FROM acct
),
hz AS (
    SELECT *,
        CAST(reported_on + to_months(CAST(k_wo AS INTEGER)) AS DATE) AS d_wo,
        CAST(reported_on + to_months(CAST(k_sf AS INTEGER)) AS DATE) AS d_sf,
        CAST(reported_on + to_months(CAST(k_rs AS INTEGER)) AS DATE) AS d_rs,
        CAST(reported_on + to_months(CAST(k_st AS INTEGER)) AS DATE) AS d_st,
        CAST(reported_on + to_months(CAST(k_wd AS INTEGER)) AS DATE) AS d_wd,
        list_transform([2, 3, 6, 12, 24], lambda n:
            CASE WHEN reported_on IS NULL THEN NULL
                 WHEN (CASE WHEN age < n THEN age ELSE 0 END) >= 0 THEN
                     TRY_CAST(list_max(list_filter(list_slice(spelt, 1, CASE WHEN age < n THEN age ELSE 0 END),
                                                   lambda t: regexp_full_match(t, '([0-9]{3}|-100|-200)'))) AS INTEGER)
                 ELSE TRY_CAST(list_max(list_filter(
                     list_transform(range(0, (greatest(length(h) + 3 * age, 0) + 2) // 3), lambda i:
                         CASE substr(h, 1 + 3 * i, 3) WHEN 'DDD' THEN '-100' WHEN 'XXX' THEN '-200' ELSE substr(h, 1 + 3 * i, 3) END),
                     lambda t: regexp_full_match(t, '([0-9]{3}|-100|-200)'))) AS INTEGER)
            END) AS hv
    FROM per
),
agg AS (
    SELECT
        applicant_id,
        CAST(2025 - year(min(reported_on)) AS INTEGER) AS credit_history_years,
        bool_or(is_own AND write_off_amount > 500) AS f_wo_own,
        arg_min(d_wo, strftime(d_wo, '%d/%m/%Y')) FILTER (WHERE is_own AND k_wo IS NOT NULL AND d_wo IS NOT NULL) AS x_wo_own,
        bool_or(NOT is_own AND write_off_amount > 500) AS f_wo_oth,
        arg_min(d_wo, strftime(d_wo, '%d/%m/%Y')) FILTER (WHERE NOT is_own AND k_wo IS NOT NULL AND d_wo IS NOT NULL) AS x_wo_oth,
        bool_or(is_own AND k_sf IS NOT NULL) AS f_sf_own,
        arg_min(d_sf, strftime(d_sf, '%d/%m/%Y')) FILTER (WHERE is_own AND k_sf IS NOT NULL AND d_sf IS NOT NULL) AS x_sf_own,
        bool_or(NOT is_own AND k_sf IS NOT NULL) AS f_sf_oth,
        arg_min(d_sf, strftime(d_sf, '%d/%m/%Y')) FILTER (WHERE NOT is_own AND k_sf IS NOT NULL AND d_sf IS NOT NULL) AS x_sf_oth,
        bool_or(is_own AND k_rs IS NOT NULL) AS f_rs_own,
        arg_min(d_rs, strftime(d_rs, '%d/%m/%Y')) FILTER (WHERE is_own AND k_rs IS NOT NULL AND d_rs IS NOT NULL) AS x_rs_own,
        bool_or(NOT is_own AND k_rs IS NOT NULL) AS f_rs_oth,
        arg_min(d_rs, strftime(d_rs, '%d/%m/%Y')) FILTER (WHERE NOT is_own AND k_rs IS NOT NULL AND d_rs IS NOT NULL) AS x_rs_oth,
        bool_or(is_own AND k_st IS NOT NULL) AS f_st_own,
        arg_min(d_st, strftime(d_st, '%d/%m/%Y')) FILTER (WHERE is_own AND k_st IS NOT NULL AND d_st IS NOT NULL) AS x_st_own,
        bool_or(NOT is_own AND k_st IS NOT NULL) AS f_st_oth,
        arg_min(d_st, strftime(d_st, '%d/%m/%Y')) FILTER (WHERE NOT is_own AND k_st IS NOT NULL AND d_st IS NOT NULL) AS x_st_oth,
        -- The other-lender wilful-default flag repeats the own test.
        bool_or(is_own AND k_wd IS NOT NULL) AS f_wd_own,
        arg_min(d_wd, strftime(d_wd, '%d/%m/%Y')) FILTER (WHERE is_own AND k_wd IS NOT NULL AND d_wd IS NOT NULL) AS x_wd_own,
        max(CASE WHEN is_own THEN coalesce(mx, 0) ELSE 0 END) AS max_dpd_own,
        max(CASE WHEN NOT is_own THEN coalesce(mx, 0) ELSE 0 END) AS max_dpd_other,
        max(coalesce(mx, 0)) AS max_dpd_all,
        max(CASE WHEN is_own THEN coalesce(hv[1], 0) ELSE 0 END) AS h2o, max(CASE WHEN NOT is_own THEN coalesce(hv[1], 0) ELSE 0 END) AS h2t,
        max(CASE WHEN is_own THEN coalesce(hv[2], 0) ELSE 0 END) AS h3o, max(CASE WHEN NOT is_own THEN coalesce(hv[2], 0) ELSE 0 END) AS h3t,
        max(CASE WHEN is_own THEN coalesce(hv[3], 0) ELSE 0 END) AS h6o, max(CASE WHEN NOT is_own THEN coalesce(hv[3], 0) ELSE 0 END) AS h6t,
        max(CASE WHEN is_own THEN coalesce(hv[4], 0) ELSE 0 END) AS h12o, max(CASE WHEN NOT is_own THEN coalesce(hv[4], 0) ELSE 0 END) AS h12t,
        max(CASE WHEN is_own THEN coalesce(hv[5], 0) ELSE 0 END) AS h24o, max(CASE WHEN NOT is_own THEN coalesce(hv[5], 0) ELSE 0 END) AS h24t,
        max(CASE WHEN is_own THEN rk END) AS rk_own,
        max(CASE WHEN NOT is_own THEN rk END) AS rk_oth,
        coalesce(sum(CASE WHEN is_own THEN len(list_filter(vals, lambda x: x > 30)) END), 0) AS over30,
        count(*) FILTER (WHERE is_own AND len(list_filter(vals, lambda x: x > 0)) > 0) AS irregular,
        count(*) FILTER (WHERE st IS NOT NULL AND st NOT IN ('Closed', 'Settled', 'Cancelled', 'Written Of')) AS n_active,
        sum(bal) FILTER (WHERE st IS NOT NULL AND st NOT IN ('Closed', 'Settled', 'Cancelled', 'Written Of')) AS bal_active,
        count(*) FILTER (WHERE is_own AND st = 'Restructured') AS n_restr,
        coalesce(sum(CASE WHEN st IS DISTINCT FROM 'Closed' AND mx >= 90 THEN overdue END), 0) AS npa,
        count(*) AS n
    FROM hz
    GROUP BY applicant_id
),
latest AS (
    SELECT applicant_id, bureau_score FROM (
        SELECT applicant_id, bureau_score,
               row_number() OVER (PARTITION BY applicant_id ORDER BY pulled_at DESC, bureau_score DESC NULLS LAST) AS rn
        FROM bureau_scores
    ) WHERE rn = 1
)
SELECT
    agg.applicant_id, credit_history_years,
    CASE WHEN f_wo_own THEN 'Y' ELSE 'N' END AS write_off_own, x_wo_own AS write_off_own_date,
    CASE WHEN f_wo_oth THEN 'Y' ELSE 'N' END AS write_off_other, CASE WHEN f_wo_oth THEN x_wo_oth END AS write_off_other_date,
    CASE WHEN f_sf_own THEN 'Y' ELSE 'N' END AS suit_filed_own, CASE WHEN f_sf_own THEN x_sf_own END AS suit_filed_own_date,
    CASE WHEN f_sf_oth THEN 'Y' ELSE 'N' END AS suit_filed_other, CASE WHEN f_sf_oth THEN x_sf_oth END AS suit_filed_other_date,
    CASE WHEN f_rs_own THEN 'Y' ELSE 'N' END AS restructured_own, CASE WHEN f_rs_own THEN x_rs_own END AS restructured_own_date,
    CASE WHEN f_rs_oth THEN 'Y' ELSE 'N' END AS restructured_other, CASE WHEN f_rs_oth THEN x_rs_oth END AS restructured_other_date,
    CASE WHEN f_st_own THEN 'Y' ELSE 'N' END AS settled_own, CASE WHEN f_st_own THEN x_st_own END AS settled_own_date,
    CASE WHEN f_st_oth THEN 'Y' ELSE 'N' END AS settled_other, CASE WHEN f_st_oth THEN x_st_oth END AS settled_other_date,
    CASE WHEN f_wd_own THEN 'Y' ELSE 'N' END AS wilful_default_own, CASE WHEN f_wd_own THEN x_wd_own END AS wilful_default_own_date,
    CASE WHEN f_wd_own THEN 'Y' ELSE 'N' END AS wilful_default_other, CASE WHEN f_wd_own THEN x_wd_own END AS wilful_default_other_date,
    max_dpd_own, max_dpd_other, max_dpd_all,
    h2o AS max_dpd_2m_own, h2t AS max_dpd_2m_other, h3o AS max_dpd_3m_own, h3t AS max_dpd_3m_other,
    h6o AS max_dpd_6m_own, h6t AS max_dpd_6m_other, h12o AS max_dpd_12m_own, h12t AS max_dpd_12m_other,
    h24o AS max_dpd_24m_own, h24t AS max_dpd_24m_other,
    ['Closed Account', 'Sold/Purchased', 'Current Account', 'Delinquent', 'Restructured', 'Settled', 'Written Off', 'Suit Filed', 'Loan Declined'][rk_own + 1] AS worst_status_own,
    ['Closed Account', 'Sold/Purchased', 'Current Account', 'Delinquent', 'Restructured', 'Settled', 'Written Off', 'Suit Filed', 'Loan Declined'][rk_oth + 1] AS worst_status_other,
    CAST(over30 AS BIGINT) AS months_over_30_own,
    CAST(CASE WHEN n_active > 0 THEN bal_active END AS BIGINT) AS outstanding_balance,
    CAST(CASE WHEN n_active > 0 THEN n_active END AS BIGINT) AS active_loans,
    CAST(irregular AS BIGINT) AS irregular_loans,
    CAST(n_restr AS BIGINT) AS restructured_count,
    CAST(npa AS BIGINT) AS npa_amount,
    CASE WHEN npa > 0 THEN 'Yes' ELSE 'No' END AS npa_status,
    CAST(n AS BIGINT) AS record_count,
    latest.bureau_score
FROM agg LEFT JOIN latest ON agg.applicant_id = latest.applicant_id
