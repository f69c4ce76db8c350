-- One row per web session: the copy with the most events, then the latest start
-- and the largest field values.
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY session_id
        ORDER BY events_in_session DESC NULLS LAST, session_start_at DESC NULLS LAST,
                 distinct_id DESC NULLS LAST, channel DESC NULLS LAST,
                 gclid DESC NULLS LAST, fbclid DESC NULLS LAST,
                 utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST,
                 utm_campaign DESC NULLS LAST, utm_content DESC NULLS LAST) AS rn
    FROM (
        SELECT *, CASE WHEN gclid IS NOT NULL THEN 'google'
                       WHEN fbclid IS NOT NULL THEN 'meta'
                       ELSE lower(utm_source) END AS channel
        FROM web_sessions))
WHERE rn = 1
