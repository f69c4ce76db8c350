-- Anomalies within 30 days of the newest ledger date.
SELECT * FROM (@include(all_commission_anomalies))
WHERE commission_date >= (SELECT max(commission_date) FROM ledger) - INTERVAL 30 DAY
