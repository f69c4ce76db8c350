-- Ledger firm-days against live invoice totals, with graded variance.
WITH staged_invoices AS (
    SELECT CAST(invoice_date AS DATE) AS invoice_date, firm_id,
           CAST(invoice_amount_gbp AS DECIMAL(18,3)) AS amount, lower(status) AS status
    FROM invoices
),
totals AS (
    SELECT invoice_date, firm_id, SUM(amount) AS total
    FROM staged_invoices
    WHERE status IS NOT NULL AND status NOT IN ('void', 'cancelled')
    GROUP BY invoice_date, firm_id
),
aligned AS (
    SELECT CASE WHEN l.present THEN l.commission_date ELSE t.invoice_date END AS commission_date,
           CASE WHEN l.present THEN l.firm_id ELSE t.firm_id END AS firm_id,
           l.firm_name,
           CAST(COALESCE(l.commission_amount, 0) AS DECIMAL(18,3)) AS tracknow_commission,
           CAST(COALESCE(t.total, 0) AS DECIMAL(18,3)) AS quickbooks_commission
    FROM (SELECT *, true AS present FROM ledger) l
    FULL OUTER JOIN totals t
      ON l.commission_date = t.invoice_date AND l.firm_id = t.firm_id
)
SELECT commission_date, firm_id, firm_name, tracknow_commission, quickbooks_commission,
       CAST(quickbooks_commission - tracknow_commission AS DECIMAL(18,3)) AS variance,
       CASE WHEN tracknow_commission <> 0
            THEN CAST(CAST(quickbooks_commission - tracknow_commission AS DECIMAL(18,3)) AS DOUBLE)
                 / CAST(tracknow_commission AS DOUBLE) END AS variance_pct,
       CASE WHEN (tracknow_commission = 0 AND quickbooks_commission = 0)
                 OR abs(quickbooks_commission - tracknow_commission) <= 0.01 THEN 'matched'
            WHEN abs(quickbooks_commission - tracknow_commission)
                 <= 0.02 * abs(tracknow_commission) THEN 'within_tolerance'
            ELSE 'mismatch' END AS reconciliation_status
FROM aligned
