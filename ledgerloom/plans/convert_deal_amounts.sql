-- Deal amount times the rate of the first rate-sheet row whose currency is USD, case-blind.
WITH rate AS (
    SELECT rate FROM fx_rates WHERE lower(currency) = lower('USD') ORDER BY row_no LIMIT 1
)
SELECT id, amount, amount * (SELECT rate FROM rate) AS converted_amount FROM deals
