-- SUM, PRODUCT, AVERAGE and COUNT over the non-NULL rates.
SELECT sum(rate) AS total, product(rate) AS product, avg(rate) AS average, CAST(count(rate) AS BIGINT) AS cells
FROM fx_rates
