-- Every anomaly over the whole ledger history.
SELECT commission_date, firm_id, firm_name, a AS commission_today,
       CAST(s AS DOUBLE) / n AS commission_7d_avg,
       (CAST(a AS DOUBLE) - CAST(s AS DOUBLE) / n) / (CAST(s AS DOUBLE) / n) AS pct_change_vs_7d_avg,
       'anomaly' AS anomaly_flag,
       abs(CAST(a AS DOUBLE) - CAST(s AS DOUBLE) / n) AS revenue_impact
FROM (@include(scored_commission))
WHERE a IS NOT NULL AND n > 0 AND s <> 0 AND abs(n * a - s) > 0.40 * abs(s)
