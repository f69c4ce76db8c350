-- Reconciliation rows per status.
SELECT reconciliation_status, count(*) AS rows
FROM (@include(commission_reconciliation))
GROUP BY reconciliation_status
