-- Anomalies of the 30 days before 2026-05-31, baselines over the 37 days before it.
WITH scored AS (
    SELECT commission_date, firm_id, firm_name, commission_amount AS a,
           SUM(commission_amount) OVER w AS s, COUNT(commission_amount) OVER w AS n
    FROM ledger
    WHERE commission_date >= DATE '2026-05-31' - INTERVAL 37 DAY
    WINDOW w AS (PARTITION BY firm_id
                 ORDER BY commission_date ASC, commission_amount ASC NULLS FIRST
                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT commission_date, firm_id, firm_name, a AS commission_today,
       CAST(s AS DOUBLE) / n AS commission_7d_avg,
       (CAST(a AS DOUBLE) - CAST(s AS DOUBLE) / n) / (CAST(s AS DOUBLE) / n) AS pct_change_vs_7d_avg,
       'anomaly' AS anomaly_flag,
       abs(CAST(a AS DOUBLE) - CAST(s AS DOUBLE) / n) AS revenue_impact
FROM scored
WHERE a IS NOT NULL AND n > 0 AND s <> 0 AND abs(n * a - s) > 0.40 * abs(s)
  AND commission_date >= DATE '2026-05-31' - INTERVAL 30 DAY
