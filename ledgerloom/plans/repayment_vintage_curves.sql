-- Money collected per month of disbursement, counted anew for the end of each month since.
WITH lent AS (
    SELECT loan_id, loan_amount, CAST(date_trunc('month', CAST(disbursed_at AS TIMESTAMP)) AS DATE) AS cohort_month FROM disbursements WHERE status IN (5, 6, 7)
), cohorts AS (
    SELECT cohort_month, count(*) AS loans, sum(loan_amount) AS disbursed FROM lent GROUP BY cohort_month
), grid AS (
    SELECT *, CAST(m AS INTEGER) AS months_on_book FROM cohorts, range(0, 1200) AS r(m) WHERE cohort_month + to_months(CAST(m AS INTEGER)) <= DATE '2024-12-31'
), payments AS (
    SELECT cohort_month, CAST(paid_at AS TIMESTAMP) AS paid_at, emi_amount FROM (SELECT DISTINCT * FROM repayments) JOIN lent USING (loan_id)
), collected AS (
    SELECT g.cohort_month, months_on_book, sum(emi_amount) AS collected
    FROM grid g JOIN payments p ON p.cohort_month = g.cohort_month AND paid_at < g.cohort_month + to_months(months_on_book + 1) GROUP BY ALL
)
SELECT cohort_month, months_on_book, loans, disbursed, coalesce(collected, 0) AS collected,
       CASE WHEN disbursed <> 0 THEN coalesce(collected, 0) / disbursed END AS collected_share
FROM grid LEFT JOIN collected USING (cohort_month, months_on_book)
