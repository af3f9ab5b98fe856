-- Each loan's rate between its investor's minimum and maximum.
WITH b AS (SELECT investor_id, min(annual_rate) AS lo, max(annual_rate) AS hi FROM disbursements GROUP BY investor_id)
SELECT d.loan_id, d.investor_id, CASE WHEN b.hi <> b.lo THEN (d.annual_rate - b.lo) / (b.hi - b.lo) END AS scaled
FROM disbursements d LEFT JOIN b ON d.investor_id = b.investor_id
