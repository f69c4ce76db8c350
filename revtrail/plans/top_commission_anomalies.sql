-- The ten largest recent anomalies with the total recent count.
WITH recent AS (@include(latest_commission_anomalies)),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY revenue_impact DESC, firm_id ASC NULLS LAST,
                 commission_date ASC NULLS LAST, commission_today ASC NULLS LAST) AS impact_rank
    FROM recent)
SELECT CAST(impact_rank AS INTEGER) AS impact_rank, commission_date, firm_id, firm_name,
       commission_today, commission_7d_avg, pct_change_vs_7d_avg, anomaly_flag, revenue_impact,
       (SELECT count(*) FROM recent) AS total_anomalies
FROM ranked WHERE impact_rank <= 10
