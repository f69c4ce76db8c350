-- Per firm-day: active order commission, ledger commission and live invoices.
WITH sides AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, firm_id,
           referral_bonus AS o, 0 AS l, 0 AS i
    FROM (@include(latest_conversions)) WHERE status = 'active'
    UNION ALL
    SELECT commission_date, firm_id, 0, commission_amount, 0 FROM ledger
    UNION ALL
    SELECT CAST(invoice_date AS DATE), firm_id, 0, 0, CAST(invoice_amount_gbp AS DECIMAL(18,3))
    FROM invoices
    WHERE lower(status) IS NOT NULL AND lower(status) NOT IN ('void', 'cancelled')
),
sums AS (
    SELECT d AS commission_date, firm_id,
           CAST(COALESCE(SUM(o), 0) AS DECIMAL(18,3)) AS order_commission,
           CAST(COALESCE(SUM(l), 0) AS DECIMAL(18,3)) AS ledger_commission,
           CAST(COALESCE(SUM(i), 0) AS DECIMAL(18,3)) AS invoice_commission
    FROM sides WHERE d IS NOT NULL AND firm_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(ledger_commission - order_commission AS DECIMAL(18,3)) AS ledger_minus_orders,
       CAST(invoice_commission - ledger_commission AS DECIMAL(18,3)) AS invoices_minus_ledger
FROM sums
