-- Per firm and ledger day, commission over the trailing seven calendar days.
WITH per_day AS (
    SELECT firm_id, commission_date,
           CAST(SUM(commission_amount) AS DECIMAL(18,3)) AS day_commission
    FROM ledger
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL
    GROUP BY firm_id, commission_date
)
SELECT firm_id, commission_date, day_commission,
       CAST(COALESCE(SUM(day_commission) OVER w, 0) AS DECIMAL(18,3)) AS rolling_7d_commission,
       CAST(COUNT(day_commission) OVER w AS INTEGER) AS days_with_data
FROM per_day
WINDOW w AS (PARTITION BY firm_id ORDER BY commission_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
