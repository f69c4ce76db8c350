-- Check rows for order IDs occurring more than once.
SELECT 'duplicate_conversions' AS check_name,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS check_run_at,
       'P2' AS severity, CAST(count(*) AS DOUBLE) AS observed_value,
       CAST(1 AS DOUBLE) AS threshold, 'FAIL' AS status,
       'Order: ' || id || ', rows: ' || CAST(count(*) AS VARCHAR) AS details
FROM checkouts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
