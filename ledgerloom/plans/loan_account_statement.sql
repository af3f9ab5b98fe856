-- Money paid out and received per loan, with the net position after each movement.
WITH movements AS (
    SELECT loan_id, disbursed_at AS moved_at, 'disbursement' AS kind, CAST(round(loan_amount, 2) AS DECIMAL(38, 2)) AS paid_out,
           CAST(NULL AS DECIMAL(38, 2)) AS paid_in, bank_name, 'N/A' AS transfer_ref
    FROM disbursements WHERE status IN (5, 6, 7)
    UNION ALL
    SELECT loan_id, paid_at, 'repayment', NULL, CAST(round(emi_amount, 2) AS DECIMAL(38, 2)), 'N/A', transfer_ref
    FROM (SELECT DISTINCT * FROM repayments)
)
SELECT loan_id, moved_at, strftime(CAST(moved_at AS TIMESTAMP) + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:00') AS local_minute, kind, paid_out, paid_in,
       bank_name, transfer_ref,
       CAST(sum(coalesce(paid_out, 0) - coalesce(paid_in, 0)) OVER (PARTITION BY loan_id ORDER BY moved_at) AS DECIMAL(38, 2)) AS net_position
FROM movements
