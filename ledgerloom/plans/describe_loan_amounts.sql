-- Count, mean, sample std, minimum, interpolated quartiles and maximum of loan amounts.
SELECT CAST(count(loan_amount) AS BIGINT) AS n, avg(loan_amount) AS mean, stddev_samp(loan_amount) AS std,
       min(loan_amount) AS min, quantile_cont(loan_amount, 0.25) AS p25, quantile_cont(loan_amount, 0.5) AS p50,
       quantile_cont(loan_amount, 0.75) AS p75, max(loan_amount) AS max
FROM disbursements
