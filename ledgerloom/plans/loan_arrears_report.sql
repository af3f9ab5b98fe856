-- Due, paid and missing amounts per loan on 2024-12-31; every instalment is looked at on its own.
WITH paid AS (
    SELECT loan_id, sum(CAST(round(emi_amount, 2) AS DECIMAL(18, 2))) AS paid
    FROM (SELECT DISTINCT * FROM repayments) WHERE paid_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY loan_id
), loans AS (
    SELECT loan_id, investor_id, customer_id, tenure, emi_start, CAST(round(emi_amount, 2) AS DECIMAL(18, 2)) AS emi, coalesce(paid, 0) AS paid
    FROM disbursements LEFT JOIN paid USING (loan_id) WHERE status IN (5, 6, 7)
), instalments AS (
    SELECT loan_id, CAST(emi_start + to_months(CAST(i - 1 AS INTEGER)) AS DATE) AS due_on, i * emi > paid AS open, emi
    FROM loans, range(1, 1000) AS r(i) WHERE emi > 0 AND i <= tenure
), due AS (
    SELECT loan_id, count(*) AS n, sum(emi) AS due, min(due_on) FILTER (open) AS oldest FROM instalments WHERE due_on <= DATE '2024-12-31' GROUP BY loan_id
)
SELECT loan_id, investor_id, customer_id, CAST(coalesce(n, 0) AS INTEGER) AS instalments_due, CAST(coalesce(due, 0) AS DECIMAL(38, 2)) AS due_amount,
       CAST(paid AS DECIMAL(38, 2)) AS paid_amount, CAST(greatest(coalesce(due, 0) - paid, 0) AS DECIMAL(38, 2)) AS arrears_amount,
       CAST(CASE WHEN coalesce(due, 0) > paid THEN DATE '2024-12-31' - oldest ELSE 0 END AS INTEGER) AS days_past_due
FROM loans LEFT JOIN due USING (loan_id)
