-- Orders before the first session date (midnight UTC), and those lacking an affiliate session.
WITH cut AS (SELECT min(session_date) AS cutoff FROM web_sessions)
SELECT cutoff,
       (SELECT count(*) FROM checkouts
        WHERE created_at < CAST(cutoff AS TIMESTAMP) AT TIME ZONE 'UTC') AS orders_before,
       (SELECT count(*) FROM checkouts
        WHERE created_at < CAST(cutoff AS TIMESTAMP) AT TIME ZONE 'UTC'
          AND affiliate_session_id IS NULL) AS missing_before
FROM cut
