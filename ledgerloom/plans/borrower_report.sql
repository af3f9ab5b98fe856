-- Loans below 1.5 billion created on or after 2021-01-01 UTC.
SELECT _id AS doc_id, deal_name, client_name AS borrower_name, created_at, facility_limit AS loan_amount,
       tenor AS expected_tenor, loan_type, interest
FROM loan_documents
WHERE facility_limit < 1500000000 AND created_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
