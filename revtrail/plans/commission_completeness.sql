-- Firm-days of 2026-02-01..2026-05-31 with no ledger row or only NULL commission.
WITH expected AS (
    SELECT f.id AS firm_id, CAST(d.day AS DATE) AS commission_date
    FROM firms f, generate_series(DATE '2026-02-01', DATE '2026-05-31', INTERVAL 1 DAY) AS d(day)
    WHERE f.id IS NOT NULL
),
seen AS (
    SELECT firm_id, commission_date, count(commission_amount) AS amounts
    FROM ledger GROUP BY 1, 2
)
SELECT e.firm_id, e.commission_date,
       CASE WHEN s.amounts IS NULL THEN 'missing_row' ELSE 'null_amount' END AS issue
FROM expected e
LEFT JOIN seen s ON s.firm_id = e.firm_id AND s.commission_date = e.commission_date
WHERE COALESCE(s.amounts, 0) = 0
