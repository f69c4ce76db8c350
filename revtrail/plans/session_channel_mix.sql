-- Distinct and converting web sessions per day and channel.
SELECT session_date,
       CASE WHEN gclid IS NOT NULL THEN 'google' WHEN fbclid IS NOT NULL THEN 'meta'
            ELSE lower(utm_source) END AS channel,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE has_tracknow_conversion) AS converting_sessions
FROM web_sessions GROUP BY 1, 2
