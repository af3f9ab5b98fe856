-- Every disbursement at the maximum loan amount.
SELECT loan_id, loan_amount FROM disbursements WHERE loan_amount = (SELECT max(loan_amount) FROM disbursements)
