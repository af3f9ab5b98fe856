-- Loans below the 70,000 highlight threshold.
SELECT loan_id, loan_amount, loan_amount < 70000 AS below_threshold FROM disbursements
