-- Each loan's rate on a three-colour scale at its investor's 0th, 50th and 90th percentiles.
WITH b AS (
    SELECT investor_id, quantile_cont(annual_rate, 0.0) AS s0, quantile_cont(annual_rate, 0.5) AS s50,
           quantile_cont(annual_rate, 0.9) AS s90
    FROM disbursements GROUP BY investor_id
)
SELECT d.loan_id, d.investor_id,
       CASE WHEN d.annual_rate IS NULL THEN NULL
            WHEN d.annual_rate <= b.s50 THEN CASE WHEN b.s50 = b.s0 THEN 0.5 ELSE greatest(0.5 * (d.annual_rate - b.s0) / (b.s50 - b.s0), 0.0) END
            WHEN d.annual_rate <= b.s90 THEN CASE WHEN b.s90 = b.s50 THEN 1.0 ELSE 0.5 + 0.5 * (d.annual_rate - b.s50) / (b.s90 - b.s50) END
            ELSE 1.0 END AS scaled
FROM disbursements d LEFT JOIN b ON d.investor_id = b.investor_id
