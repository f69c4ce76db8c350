-- Mismatches, with the grade that each change to the invoice total would give.
WITH facts AS (
    SELECT commission_date, firm_id, tracknow_commission, quickbooks_commission, variance
    FROM (@include(commission_reconciliation)) WHERE reconciliation_status = 'mismatch'
),
typed AS (
    SELECT CAST(invoice_date AS DATE) AS day, firm_id, upper(currency) AS currency,
           CAST(invoice_amount_gbp AS DECIMAL(18,3)) AS amount,
           COALESCE(lower(status) NOT IN ('void', 'cancelled'), false) AS live
    FROM invoices
),
changed AS (
    SELECT f.*,
           COALESCE((SELECT sum(i.invoice_amount_gbp) FROM (@include(current_invoices)) i
                     WHERE i.invoice_date IS NOT DISTINCT FROM f.commission_date
                       AND i.firm_id IS NOT DISTINCT FROM f.firm_id
                       AND i.status NOT IN ('void', 'cancelled')), 0) AS latest,
           COALESCE((SELECT sum(amount) FROM typed i
                     WHERE i.day IS NOT DISTINCT FROM f.commission_date
                       AND i.firm_id IS NOT DISTINCT FROM f.firm_id), 0) AS every,
           COALESCE((SELECT sum(amount) FROM typed i
                     WHERE i.day IS NOT DISTINCT FROM f.commission_date
                       AND i.firm_id IS NOT DISTINCT FROM f.firm_id
                       AND i.live AND i.currency = 'GBP'), 0) AS gbp
    FROM facts f
)
SELECT commission_date, firm_id, tracknow_commission, quickbooks_commission, variance,
       abs(latest - tracknow_commission) <= greatest(0.01, 0.02 * abs(tracknow_commission))
           AS latest_version_settles,
       abs(every - tracknow_commission) <= greatest(0.01, 0.02 * abs(tracknow_commission))
           AS dropped_status_settles,
       abs(gbp - tracknow_commission) <= greatest(0.01, 0.02 * abs(tracknow_commission))
           AS gbp_only_settles,
       EXISTS (SELECT 1 FROM facts n
               WHERE n.firm_id = c.firm_id AND abs(n.commission_date - c.commission_date) = 1
                 AND abs(n.variance + c.variance)
                     <= greatest(0.01, 0.02 * abs(n.tracknow_commission + c.tracknow_commission)))
           AS neighbour_day_settles
FROM changed c
