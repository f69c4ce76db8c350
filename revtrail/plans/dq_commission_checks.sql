-- One check result per reconciliation row, stamped with a fixed run time.
SELECT 'quickbooks_reconciliation' AS check_name,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS check_run_at,
       CASE WHEN reconciliation_status = 'mismatch' THEN 'P1' ELSE 'P3' END AS severity,
       abs(variance_pct) AS observed_value,
       CAST(0.02 AS DOUBLE) AS threshold,
       CASE WHEN reconciliation_status = 'mismatch' THEN 'FAIL' ELSE 'PASS' END AS status,
       concat('Firm: ', firm_id, ', date: ', strftime(commission_date, '%Y-%m-%d'),
              ', variance: ', CAST(variance AS VARCHAR)) AS details
FROM (@include(commission_reconciliation))
