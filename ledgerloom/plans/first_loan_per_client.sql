-- Each client's earliest disbursed document; undated ones come last.
SELECT customer_id, _id AS doc_id, deal_name, disbursement_date, facility_limit FROM loan_documents
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY disbursement_date NULLS LAST, _id) = 1
