-- Newest version of each invoice, typed and normalised.
SELECT invoice_id, CAST(invoice_date AS DATE) AS invoice_date, firm_id,
       CAST(invoice_amount_gbp AS DECIMAL(18,3)) AS invoice_amount_gbp,
       upper(currency) AS currency, lower(status) AS status, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY updated_at DESC NULLS LAST, status ASC NULLS LAST,
                 invoice_amount_gbp ASC NULLS LAST, invoice_date ASC NULLS LAST,
                 firm_id ASC NULLS LAST, currency ASC NULLS LAST) AS rn
    FROM invoices)
WHERE rn = 1
