-- First and last business date of orders and sessions.
SELECT 'checkouts' AS source, min(CAST(timezone('UTC', created_at) AS DATE)) AS min_date,
       max(CAST(timezone('UTC', created_at) AS DATE)) AS max_date,
       CAST(datediff('day', min(CAST(timezone('UTC', created_at) AS DATE)),
                     max(CAST(timezone('UTC', created_at) AS DATE))) + 1 AS INTEGER) AS days_inclusive
FROM checkouts
UNION ALL
SELECT 'web_sessions', min(session_date), max(session_date),
       CAST(datediff('day', min(session_date), max(session_date)) + 1 AS INTEGER)
FROM web_sessions
