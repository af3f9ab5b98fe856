-- The ten largest deals by amount, NULLs last, ties by id.
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, id) AS INTEGER) AS rank, id, amount
FROM deals
ORDER BY amount DESC NULLS LAST, id
LIMIT 10
