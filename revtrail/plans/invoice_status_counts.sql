-- Invoices per lower-cased status, liveness and amounts.
SELECT lower(status) AS status, count(*) AS rows,
       COALESCE(lower(status) NOT IN ('void', 'cancelled'), false) AS is_live,
       CAST(COALESCE(SUM(CAST(invoice_amount_gbp AS DECIMAL(18,3))), 0) AS DECIMAL(18,3)) AS amount
FROM invoices
GROUP BY lower(status)
