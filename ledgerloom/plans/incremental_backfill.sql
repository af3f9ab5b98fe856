-- Monthly runs from 2021-01 to 2024-12: rows delivered by each run and rows that arrived after it.
WITH w AS (
    SELECT CAST(ws AS TIMESTAMPTZ) AS window_start, CAST(ws + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS window_end
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS t(ws)
)
SELECT w.window_start, w.window_end,
       CAST(count(d.loan_id) FILTER (WHERE d.loaded_at <= w.window_end) AS BIGINT) AS delivered,
       CAST(count(d.loan_id) FILTER (WHERE d.loaded_at > w.window_end) AS BIGINT) AS late
FROM w LEFT JOIN disbursements d ON d.disbursed_at > w.window_start AND d.disbursed_at <= w.window_end
GROUP BY w.window_start, w.window_end
