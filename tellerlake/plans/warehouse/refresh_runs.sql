-- The default schedule. A run sees the bronze rows that were loaded before loaded_before.
SELECT * FROM (VALUES
    (1, TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-01'),
    (2, TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-01'),
    (3, TIMESTAMP '2025-05-01', TIMESTAMP 'infinity')
) AS runs(run, run_time, loaded_before)
