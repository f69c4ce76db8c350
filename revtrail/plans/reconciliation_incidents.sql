-- Runs of failing firm-days without a passing firm-day between them.
WITH days AS (
    SELECT firm_id, commission_date, bool_or(reconciliation_status = 'mismatch') AS failing,
           sum(variance) FILTER (WHERE reconciliation_status = 'mismatch') AS variance
    FROM (@include(commission_reconciliation))
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL
    GROUP BY firm_id, commission_date
),
failures AS (
    SELECT d.*,
           (SELECT max(p.commission_date) FROM days p
            WHERE p.firm_id = d.firm_id AND NOT p.failing
              AND p.commission_date < d.commission_date) AS last_pass,
           EXISTS (SELECT 1 FROM days n
                   WHERE n.firm_id = d.firm_id AND n.commission_date > d.commission_date) AS followed
    FROM days d WHERE d.failing
)
SELECT firm_id, min(commission_date) AS first_date, max(commission_date) AS last_date,
       count(*) AS failing_days, sum(variance) AS total_variance,
       NOT bool_and(followed) AS is_open
FROM failures
GROUP BY firm_id, last_pass
