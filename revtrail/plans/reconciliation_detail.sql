-- All reconciliation rows.
SELECT * FROM (@include(commission_reconciliation))
