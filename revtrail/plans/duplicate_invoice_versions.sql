-- Invoices landed more than once.
SELECT invoice_id, count(*) AS rows,
       count(*) - count(DISTINCT (invoice_id, invoice_date, firm_id, invoice_amount_gbp,
                                  currency, status, updated_at)) AS exact_copies,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       list_sort(list_distinct(list(status))) AS statuses
FROM invoices
GROUP BY invoice_id
HAVING count(*) >= 2
