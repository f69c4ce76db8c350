-- Reconciliation rows dated 2026-05-01 to 2026-05-31.
SELECT * FROM (@include(commission_reconciliation))
WHERE commission_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
