-- Count, minimum, maximum, mean and sample standard deviation of loan amounts per investor.
SELECT investor_id, CAST(count(loan_amount) AS BIGINT) AS n, min(loan_amount) AS min_amount, max(loan_amount) AS max_amount,
       avg(loan_amount) AS mean_amount, stddev_samp(loan_amount) AS std_amount
FROM disbursements GROUP BY investor_id
