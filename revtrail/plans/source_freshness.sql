-- Age of the newest row of each source at 2026-06-01 00:00 UTC against 24 hours.
WITH newest AS (
    SELECT 'checkouts' AS source, (SELECT max(created_at) FROM checkouts) AS newest_at
    UNION ALL SELECT 'touches', (SELECT max(event_at) FROM touches)
    UNION ALL SELECT 'web_sessions', (SELECT max(session_start_at) FROM web_sessions)
    UNION ALL SELECT 'ledger', (SELECT CAST(max(commission_date) AS TIMESTAMP) AT TIME ZONE 'UTC' FROM ledger)
    UNION ALL SELECT 'invoices', (SELECT max(updated_at) FROM invoices)
)
SELECT source, newest_at,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(newest_at)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(newest_at)) / 3600000000.0 <= 24
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM newest
