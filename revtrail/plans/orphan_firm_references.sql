-- Firm IDs used by a source but missing from the firm table.
WITH used AS (
    SELECT 'checkouts' AS source, firm_id, count(*) AS rows FROM checkouts
    WHERE firm_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'ledger', firm_id, count(*) FROM ledger WHERE firm_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'invoices', firm_id, count(*) FROM invoices WHERE firm_id IS NOT NULL GROUP BY 2
)
SELECT * FROM used u WHERE NOT EXISTS (SELECT 1 FROM firms f WHERE f.id = u.firm_id)
