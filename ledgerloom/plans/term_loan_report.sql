-- Flattened matured, settled and finalized term-loan documents.
SELECT
    _id AS doc_id,
    transaction_state,
    client_name,
    deal_name,
    facility_limit AS sanction_amount,
    CASE WHEN coalesce(list_sum(list_transform(list_filter(tranches, lambda t: t.state = 'disbursed'), lambda t: t.amount)), 0) = 0 THEN NULL
         ELSE CAST(list_sum(list_transform(list_filter(tranches, lambda t: t.state = 'disbursed'), lambda t: t.amount)) AS DECIMAL(38, 5)) END AS disbursed_amount,
    CASE WHEN len(list_filter(tranches, lambda t: t.state = 'disbursed')) > 0
         THEN 'Tranche' || CAST(len(list_filter(tranches, lambda t: t.state = 'disbursed')) AS VARCHAR) END AS tranche,
    interest.effective_interest_rate AS interest_rate,
    interest.type AS rate_type,
    interest.spread AS spread,
    CASE WHEN interest.type = 'floating' THEN interest.spread_reset_frequency END AS reset_frequency,
    moratorium,
    tenor_in_months AS tenor_months,
    processing_fee,
    disbursement_date,
    interest_repayment_frequency,
    principal_repayment_frequency,
    repayment_type,
    protection.security.charge_type AS charge_type,
    protection.security.security_cover AS security_cover,
    availability_period,
    _type AS loan_type,
    rating,
    concat_ws(', ',
        CASE WHEN len(protection.corporate_guarantee) > 0 THEN 'Corporate Guarantee' END,
        CASE WHEN len(protection.promoter_guarantee) > 0 THEN 'Promoter Guarantee' END) AS guarantees,
    security_type
FROM loan_documents
WHERE _type = 'TermLoan::Transaction' AND transaction_state IN ('matured', 'settled', 'finalized')
