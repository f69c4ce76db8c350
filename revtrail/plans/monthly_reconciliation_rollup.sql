-- Monthly totals and grade counts per firm.
SELECT CAST(date_trunc('month', commission_date) AS DATE) AS month, firm_id,
       CAST(SUM(tracknow_commission) AS DECIMAL(18,3)) AS tracknow_commission,
       CAST(SUM(quickbooks_commission) AS DECIMAL(18,3)) AS quickbooks_commission,
       CAST(SUM(variance) AS DECIMAL(18,3)) AS variance,
       count(*) FILTER (WHERE reconciliation_status = 'matched') AS matched,
       count(*) FILTER (WHERE reconciliation_status = 'within_tolerance') AS within_tolerance,
       count(*) FILTER (WHERE reconciliation_status = 'mismatch') AS mismatch
FROM (@include(commission_reconciliation))
GROUP BY 1, 2
