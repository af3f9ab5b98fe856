-- Name and number of each loan's parties, empty where the token is blank or unknown.
SELECT d.loan_id,
       coalesce(trim(b.holder_name), '') AS borrower_name, coalesce(trim(b.id_number), '') AS borrower_id_number,
       coalesce(trim(c.holder_name), '') AS co_borrower_name, coalesce(trim(c.id_number), '') AS co_borrower_id_number
FROM disbursements d
LEFT JOIN loan_identities i ON i.loan_id = d.loan_id
LEFT JOIN identity_tokens b ON b.token = trim(i.borrower_token)
LEFT JOIN identity_tokens c ON c.token = trim(i.co_borrower_token)
