-- Rows disbursed in (2024-03-31 18:30, 2024-06-30 18:30] UTC and loaded by the run's end.
SELECT loan_id, disbursed_at, loaded_at FROM disbursements
WHERE disbursed_at > TIMESTAMPTZ '2024-03-31 18:30:00+00' AND disbursed_at <= TIMESTAMPTZ '2024-06-30 18:30:00+00'
  AND loaded_at <= TIMESTAMPTZ '2024-06-30 18:30:00+00'
