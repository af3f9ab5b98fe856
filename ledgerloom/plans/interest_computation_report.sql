-- Scheduled interest per investor, partner and month, one instalment after the other.
WITH RECURSIVE schedule AS (
    SELECT investor_id, customer_id, emi_start, emi_amount, tenure, annual_rate / 1200 AS rate, 0 AS paid, CAST(loan_amount AS DOUBLE) AS principal
    FROM disbursements WHERE status IN (5, 6, 7) AND tenure >= 1
    UNION ALL
    SELECT investor_id, customer_id, emi_start, emi_amount, tenure, rate, paid + 1, principal - (emi_amount - principal * rate)
    FROM schedule WHERE paid + 1 < tenure
)
SELECT investor_id, customer_id, CAST(date_trunc('month', emi_start + to_months(paid)) AS DATE) AS month, count(*) AS instalments,
       sum(principal) AS opening_principal, sum(principal * rate) AS interest, sum(emi_amount - principal * rate) AS principal_repaid
FROM schedule GROUP BY ALL
