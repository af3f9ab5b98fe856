-- Event flags and latest event dates per applicant and side.
WITH acct AS (
    SELECT
        applicant_id,
        coalesce(self_indicator, false) AS is_own,
        write_off_amount,
        CASE
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d-%m-%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_reported, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(date_reported, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(
                substr(date_reported, 1, 6) || CASE WHEN CAST(substr(date_reported, 7, 2) AS INTEGER) < 69 THEN '20' ELSE '19' END
                || substr(date_reported, 7, 2), '%d-%m-%Y') AS DATE)
        END AS reported_on,
        list_transform(range(0, (length(status_history) + 2) // 3), lambda i: substr(status_history, 1 + 3 * i, 3)) AS tok
    FROM bureau_accounts
),
slots AS (
    SELECT
        applicant_id, is_own, write_off_amount, reported_on,
        CASE WHEN list_contains(tok, 'S06') THEN list_position(tok, 'S06') - 1 END AS k_wo,
        CASE WHEN list_contains(tok, 'S16') THEN list_position(tok, 'S16') - 1
             WHEN list_contains(tok, 'S23') THEN list_position(tok, 'S23') - 1 END AS k_sf,
        CASE WHEN list_contains(tok, 'S18') THEN list_position(tok, 'S18') - 1 END AS k_rs,
        CASE WHEN list_contains(tok, 'S19') THEN list_position(tok, 'S19') - 1 END AS k_st,
        CASE WHEN list_contains(tok, 'S22') THEN list_position(tok, 'S22') - 1 END AS k_wd
    FROM acct
),
ev AS (
    SELECT *,
        CAST(reported_on - to_months(CAST(k_wo AS INTEGER)) AS DATE) AS d_wo,
        CAST(reported_on - to_months(CAST(k_sf AS INTEGER)) AS DATE) AS d_sf,
        CAST(reported_on - to_months(CAST(k_rs AS INTEGER)) AS DATE) AS d_rs,
        CAST(reported_on - to_months(CAST(k_st AS INTEGER)) AS DATE) AS d_st,
        CAST(reported_on - to_months(CAST(k_wd AS INTEGER)) AS DATE) AS d_wd
    FROM slots
),
agg AS (
    SELECT
        applicant_id,
        bool_or(is_own AND write_off_amount > 500) AS f_wo_own,
        max(CASE WHEN is_own AND k_wo IS NOT NULL THEN d_wo END) AS x_wo_own,
        bool_or(NOT is_own AND write_off_amount > 500) AS f_wo_oth,
        max(CASE WHEN NOT is_own AND k_wo IS NOT NULL THEN d_wo END) AS x_wo_oth,
        bool_or(is_own AND k_sf IS NOT NULL) AS f_sf_own,
        max(CASE WHEN is_own AND k_sf IS NOT NULL THEN d_sf END) AS x_sf_own,
        bool_or(NOT is_own AND k_sf IS NOT NULL) AS f_sf_oth,
        max(CASE WHEN NOT is_own AND k_sf IS NOT NULL THEN d_sf END) AS x_sf_oth,
        bool_or(is_own AND k_rs IS NOT NULL) AS f_rs_own,
        max(CASE WHEN is_own AND k_rs IS NOT NULL THEN d_rs END) AS x_rs_own,
        bool_or(NOT is_own AND k_rs IS NOT NULL) AS f_rs_oth,
        max(CASE WHEN NOT is_own AND k_rs IS NOT NULL THEN d_rs END) AS x_rs_oth,
        bool_or(is_own AND k_st IS NOT NULL) AS f_st_own,
        max(CASE WHEN is_own AND k_st IS NOT NULL THEN d_st END) AS x_st_own,
        bool_or(NOT is_own AND k_st IS NOT NULL) AS f_st_oth,
        max(CASE WHEN NOT is_own AND k_st IS NOT NULL THEN d_st END) AS x_st_oth,
        bool_or(is_own AND k_wd IS NOT NULL) AS f_wd_own,
        max(CASE WHEN is_own AND k_wd IS NOT NULL THEN d_wd END) AS x_wd_own,
        bool_or(NOT is_own AND k_wd IS NOT NULL) AS f_wd_oth,
        max(CASE WHEN NOT is_own AND k_wd IS NOT NULL THEN d_wd END) AS x_wd_oth
    FROM ev
    GROUP BY applicant_id
)
SELECT
    applicant_id,
    CASE WHEN f_wo_own THEN 'Y' ELSE 'N' END AS write_off_own, CASE WHEN f_wo_own THEN x_wo_own END AS write_off_own_date,
    CASE WHEN f_wo_oth THEN 'Y' ELSE 'N' END AS write_off_other, CASE WHEN f_wo_oth THEN x_wo_oth END AS write_off_other_date,
    CASE WHEN f_sf_own THEN 'Y' ELSE 'N' END AS suit_filed_own, CASE WHEN f_sf_own THEN x_sf_own END AS suit_filed_own_date,
    CASE WHEN f_sf_oth THEN 'Y' ELSE 'N' END AS suit_filed_other, CASE WHEN f_sf_oth THEN x_sf_oth END AS suit_filed_other_date,
    CASE WHEN f_rs_own THEN 'Y' ELSE 'N' END AS restructured_own, CASE WHEN f_rs_own THEN x_rs_own END AS restructured_own_date,
    CASE WHEN f_rs_oth THEN 'Y' ELSE 'N' END AS restructured_other, CASE WHEN f_rs_oth THEN x_rs_oth END AS restructured_other_date,
    CASE WHEN f_st_own THEN 'Y' ELSE 'N' END AS settled_own, CASE WHEN f_st_own THEN x_st_own END AS settled_own_date,
    CASE WHEN f_st_oth THEN 'Y' ELSE 'N' END AS settled_other, CASE WHEN f_st_oth THEN x_st_oth END AS settled_other_date,
    CASE WHEN f_wd_own THEN 'Y' ELSE 'N' END AS wilful_default_own, CASE WHEN f_wd_own THEN x_wd_own END AS wilful_default_own_date,
    CASE WHEN f_wd_oth THEN 'Y' ELSE 'N' END AS wilful_default_other, CASE WHEN f_wd_oth THEN x_wd_oth END AS wilful_default_other_date
FROM agg
