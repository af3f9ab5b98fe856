-- Slots and total amount placed with each investor id, with the entity name.
-- Slot amounts are value percent of the deal amount in decimal arithmetic, rounded half-up to 5 places.
WITH slots AS (
    SELECT string_split(investor_id, ',')[i] AS sid,
           -- value% x amount rounded to 5 places = (value x amount) rounded to 3 places, then scaled by 1/100 exactly.
           CAST(CAST(round(TRY_CAST(string_split(investor_value, ',')[i] AS DECIMAL(38, 6)) * CAST(amount AS DECIMAL(38, 4)), 3) * 1000 AS HUGEINT)
                AS DECIMAL(30, 0)) * CAST(0.00001 AS DECIMAL(6, 5)) AS amt
    FROM deals, range(1, 5) AS r(i)
    WHERE type IN ('Ptc::Transaction', 'Securitization')
    UNION ALL
    SELECT investor_id AS sid, round(CAST(investor_amount AS DECIMAL(20, 6)), 5) AS amt
    FROM deals
    WHERE type IN ('Assignment::Transaction', 'DirectAssignment::Transaction')
),
agg AS (
    SELECT sid, CAST(count(*) AS BIGINT) AS slots, CAST(sum(amt) AS DECIMAL(38, 5)) AS total_amount
    FROM slots WHERE sid IS NOT NULL GROUP BY sid
)
SELECT agg.sid AS investor_id, e.entity_name AS investor_name, slots, total_amount
FROM agg LEFT JOIN entities e ON e.entity_id = agg.sid
