-- The firm-day commission mart: the finance sheet, unchanged.
SELECT commission_date, firm_id, firm_name, sales_amount, commission_amount FROM ledger
