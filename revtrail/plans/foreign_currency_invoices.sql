-- Live invoices not in GBP, per invoice date, firm and currency.
SELECT CAST(invoice_date AS DATE) AS invoice_date, firm_id, upper(currency) AS currency,
       count(*) AS invoices,
       CAST(COALESCE(SUM(CAST(invoice_amount_gbp AS DECIMAL(18,3))), 0) AS DECIMAL(18,3)) AS amount
FROM invoices
WHERE lower(status) IS NOT NULL AND lower(status) NOT IN ('void', 'cancelled')
  AND (currency IS NULL OR upper(currency) <> 'GBP')
GROUP BY 1, 2, 3
