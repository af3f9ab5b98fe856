-- Amounts paid per investor and partner, investor subtotals and a grand total.
SELECT investor_id, customer_id, CAST(grouping(investor_id) + grouping(customer_id) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS payments, sum(emi_amount) AS total_paid
FROM repayments GROUP BY ROLLUP (investor_id, customer_id)
