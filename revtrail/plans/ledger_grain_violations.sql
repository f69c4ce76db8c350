-- Firm-days held more than once in the finance sheet.
SELECT commission_date, firm_id, count(*) AS rows,
       count(DISTINCT commission_amount)
         + max(CASE WHEN commission_amount IS NULL THEN 1 ELSE 0 END) > 1 AS amounts_differ,
       CAST(SUM(commission_amount) AS DECIMAL(18,3)) AS total_commission
FROM ledger
WHERE commission_date IS NOT NULL AND firm_id IS NOT NULL
GROUP BY commission_date, firm_id
HAVING count(*) >= 2
