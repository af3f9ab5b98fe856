-- The 90-column deal datamart row per deal of the four known types.
SELECT
    s.id AS id,
    s.slug_id AS slug_id,
    s.type AS type,
    coalesce(lean_transaction, 'false') AS lean_transaction,
    s.mcd_id AS mcd_id,
    CAST(CASE WHEN mcd_id IS NULL THEN 0 ELSE len(string_split(mcd_id, ',')) END AS INTEGER) AS mcd_count,
    s.customer_id AS customer_id,
    coalesce(fulfillment, false) AS fulfillment,
    s.deal_name AS deal_name,
    s.created_date AS created_date,
    s.created_by AS created_by,
    s.client_name AS client_name,
    s.rating AS rating,
    s.amount AS amount,
    s.transaction_state AS transaction_state,
    s.asset_class AS asset_class,
    s.tenor_months AS tenor_months,
    s.updated_at AS updated_at,
    s.pool_original AS pool_original,
    s.pool_accepted AS pool_accepted,
    s.pool_rejected AS pool_rejected,
    auditor_id IS NOT NULL AS pool_audited,
    CAST(principal_original AS DECIMAL(18, 5)) AS principal_original,
    CAST(CASE WHEN type IN ('Ptc::Transaction', 'Assignment::Transaction') THEN (CASE WHEN len(list_filter(list_filter(string_split(coalesce(translate(principal_rejected, '[]"', ''), ''), ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS DECIMAL(38, 10)) IS NULL)) > 0 THEN NULL ELSE coalesce(list_sum(list_transform(list_filter(string_split(coalesce(translate(principal_rejected, '[]"', ''), ''), ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS DECIMAL(38, 10)))), 0) END) ELSE TRY_CAST(principal_rejected AS DECIMAL(38, 10)) END AS DECIMAL(18, 5)) AS principal_rejected,
    CAST(principal_accepted AS DECIMAL(18, 5)) AS principal_accepted,
    CAST(CASE WHEN type = 'Ptc::Transaction' THEN (CASE WHEN len(list_filter(list_filter(string_split(coalesce(translate(cashflow_accepted_interest_ptc, '[]"', ''), ''), ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS DECIMAL(38, 10)) IS NULL)) > 0 THEN NULL ELSE coalesce(list_sum(list_transform(list_filter(string_split(coalesce(translate(cashflow_accepted_interest_ptc, '[]"', ''), ''), ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS DECIMAL(38, 10)))), 0) END) + (CASE WHEN len(list_filter(list_filter(string_split(coalesce(translate(cashflow_accepted_principal_ptc, '[]"', ''), ''), ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS DECIMAL(38, 10)) IS NULL)) > 0 THEN NULL ELSE coalesce(list_sum(list_transform(list_filter(string_split(coalesce(translate(cashflow_accepted_principal_ptc, '[]"', ''), ''), ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(trim(x) AS DECIMAL(38, 10)))), 0) END) WHEN type = 'Assignment::Transaction' THEN CAST(cashflow_accepted_dav2 AS DECIMAL(38, 10)) WHEN type = 'DirectAssignment::Transaction' THEN CAST(cashflow_accepted_dav1 AS DECIMAL(38, 10)) END AS DECIMAL(18, 5)) AS cashflow_accepted,
    s.exp_interests AS exp_interests,
    CAST(CASE WHEN exp_interests IS NULL THEN 0 ELSE len(string_split(exp_interests, ',')) END AS INTEGER) AS exp_interests_count,
    s.exp_interests_details AS exp_interests_details,
    s.a1_investor_id AS a1_investor_id,
    (SELECT entity_name FROM entities e WHERE e.entity_id = s.a1_investor_id) AS a1_investor_name,
    CAST(CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN CAST(CAST(round(TRY_CAST(string_split(investor_value, ',')[1] AS DECIMAL(38, 6)) * CAST(amount AS DECIMAL(38, 4)), 3) * 1000 AS HUGEINT) AS DECIMAL(30, 0)) * CAST(0.00001 AS DECIMAL(6, 5)) ELSE CAST(investor_amount AS DECIMAL(38, 5)) END AS DECIMAL(18, 5)) AS a1_investor_amount,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_value, ',')[1] ELSE investor_value END AS a1_investor_value,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_unit, ',')[1] ELSE investor_unit END AS a1_investor_unit,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_rating, ',')[1] ELSE investor_rating END AS a1_investor_rating,
    s.a2_investor_id AS a2_investor_id,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN (SELECT entity_name FROM entities e WHERE e.entity_id = s.a2_investor_id) ELSE 'N/A' END AS a2_investor_name,
    CAST(CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN CAST(CAST(round(TRY_CAST(string_split(investor_value, ',')[2] AS DECIMAL(38, 6)) * CAST(amount AS DECIMAL(38, 4)), 3) * 1000 AS HUGEINT) AS DECIMAL(30, 0)) * CAST(0.00001 AS DECIMAL(6, 5)) ELSE NULL END AS DECIMAL(18, 5)) AS a2_investor_amount,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_value, ',')[2] ELSE NULL END AS a2_investor_value,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_unit, ',')[2] ELSE 'N/A' END AS a2_investor_unit,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_rating, ',')[2] ELSE 'N/A' END AS a2_investor_rating,
    s.a3_investor_id AS a3_investor_id,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN (SELECT entity_name FROM entities e WHERE e.entity_id = s.a3_investor_id) ELSE 'N/A' END AS a3_investor_name,
    CAST(CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN CAST(CAST(round(TRY_CAST(string_split(investor_value, ',')[3] AS DECIMAL(38, 6)) * CAST(amount AS DECIMAL(38, 4)), 3) * 1000 AS HUGEINT) AS DECIMAL(30, 0)) * CAST(0.00001 AS DECIMAL(6, 5)) ELSE NULL END AS DECIMAL(18, 5)) AS a3_investor_amount,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_value, ',')[3] ELSE NULL END AS a3_investor_value,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_unit, ',')[3] ELSE 'N/A' END AS a3_investor_unit,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_rating, ',')[3] ELSE 'N/A' END AS a3_investor_rating,
    s.a4_investor_id AS a4_investor_id,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN (SELECT entity_name FROM entities e WHERE e.entity_id = s.a4_investor_id) ELSE 'N/A' END AS a4_investor_name,
    CAST(CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN CAST(CAST(round(TRY_CAST(string_split(investor_value, ',')[4] AS DECIMAL(38, 6)) * CAST(amount AS DECIMAL(38, 4)), 3) * 1000 AS HUGEINT) AS DECIMAL(30, 0)) * CAST(0.00001 AS DECIMAL(6, 5)) ELSE NULL END AS DECIMAL(18, 5)) AS a4_investor_amount,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_value, ',')[4] ELSE NULL END AS a4_investor_value,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_unit, ',')[4] ELSE 'N/A' END AS a4_investor_unit,
    CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_rating, ',')[4] ELSE 'N/A' END AS a4_investor_rating,
    CAST(try_strptime(substr(released_on, 1, 10), '%Y-%m-%d') AS DATE) AS released_on,
    CAST(try_strptime(substr(settled_on, 1, 10), '%Y-%m-%d') AS DATE) AS settled_on,
    s.trust_name AS trust_name,
    s.trustee_id AS trustee_id,
    s.rating_agency_id AS rating_agency_id,
    (SELECT entity_name FROM entities e WHERE e.entity_id = s.rating_agency_id) AS rating_agency_name,
    s.law_firm_id AS law_firm_id,
    (SELECT entity_name FROM entities e WHERE e.entity_id = s.law_firm_id) AS law_firm_name,
    s.auditor_id AS auditor_id,
    (SELECT entity_name FROM entities e WHERE e.entity_id = s.auditor_id) AS auditor_name,
    CAST(trustee_fee AS DECIMAL(18, 5)) AS trustee_fee,
    CAST(rating_fee AS DECIMAL(18, 5)) AS rating_fee,
    CAST(legal_fee AS DECIMAL(18, 5)) AS legal_fee,
    CAST(audit_fee AS DECIMAL(18, 5)) AS audit_fee,
    CAST(stamp_duty AS DECIMAL(18, 5)) AS stamp_duty,
    CAST(arranger_fee AS DECIMAL(18, 5)) AS arranger_fee,
    CAST(CAST(try_strptime(substr(maturity_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS maturity_ts,
    CAST(CAST(try_strptime(substr(transaction_initiated_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS transaction_initiated_ts,
    CAST(CAST(try_strptime(substr(pool_uploaded_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS pool_uploaded_ts,
    CAST(CAST(try_strptime(substr(pool_processed_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS pool_processed_ts,
    CAST(CAST(try_strptime(substr(transaction_released_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS transaction_released_ts,
    CAST(CAST(try_strptime(substr(express_interest_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS express_interest_ts,
    CAST(CAST(try_strptime(substr(structure_finalised_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS structure_finalised_ts,
    CAST(CAST(try_strptime(substr(draft_legal_docs_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS draft_legal_docs_ts,
    CAST(CAST(try_strptime(substr(rating_intiated_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS rating_intiated_ts,
    CAST(CAST(try_strptime(substr(rating_rationale_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS rating_rationale_ts,
    CAST(CAST(try_strptime(substr(finalise_legal_docs_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS finalise_legal_docs_ts,
    CAST(CAST(try_strptime(substr(transaction_finalised_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS transaction_finalised_ts,
    CAST(CAST(try_strptime(substr(trustee_tasks_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS trustee_tasks_ts,
    CAST(CAST(try_strptime(substr(disburse_cp_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS disburse_cp_ts,
    CAST(CAST(try_strptime(substr(disburse_final_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS disburse_final_ts,
    CAST(CAST(try_strptime(substr(transaction_settled_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS transaction_settled_ts,
    CAST(CAST(try_strptime(substr(auditor_actions_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS auditor_actions_ts,
    CAST(CAST(try_strptime(substr(legal_opinion_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS legal_opinion_ts,
    CAST(CAST(try_strptime(substr(deal_called_off_ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMPTZ) AS deal_called_off_ts,
    s.recommended_investor_info AS recommended_investor_info,
    s.yield AS yield
FROM (
    SELECT *, CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_id, ',')[1] ELSE investor_id END AS a1_investor_id, CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_id, ',')[2] ELSE 'N/A' END AS a2_investor_id, CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_id, ',')[3] ELSE 'N/A' END AS a3_investor_id, CASE WHEN type IN ('Ptc::Transaction', 'Securitization') THEN string_split(investor_id, ',')[4] ELSE 'N/A' END AS a4_investor_id
    FROM deals
    WHERE type IN ('Ptc::Transaction', 'Securitization', 'Assignment::Transaction', 'DirectAssignment::Transaction')
) s
