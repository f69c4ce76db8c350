-- Sessions of touches that web_sessions lacks, from their distinct events.
WITH events AS (
    SELECT DISTINCT ON (event_id, posthog_session_id) *,
           COALESCE(gclid, fbclid, utm_source, utm_medium, utm_campaign, utm_content)
               IS NOT NULL AS has_campaign
    FROM touches
    WHERE posthog_session_id IS NOT NULL
      AND posthog_session_id NOT IN (SELECT session_id FROM web_sessions)
),
campaigns AS (
    SELECT * FROM events WHERE has_campaign
    QUALIFY row_number() OVER (PARTITION BY posthog_session_id ORDER BY event_at, event_id) = 1
),
visitors AS (
    SELECT * FROM events WHERE posthog_distinct_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY posthog_session_id ORDER BY event_at, event_id) = 1
),
spans AS (
    SELECT posthog_session_id, min(event_at) AS first_at, max(event_at) AS last_at,
           bool_or(lower(event_type) = 'checkout_started') AS started, count(*) AS events
    FROM events GROUP BY posthog_session_id
)
SELECT s.posthog_session_id AS session_id, v.posthog_distinct_id AS distinct_id,
       CAST(s.first_at AS DATE) AS session_date, s.first_at AS session_start_at,
       (epoch_us(s.last_at) - epoch_us(s.first_at)) // 1000000 AS session_duration_seconds,
       c.fbclid, c.gclid, c.utm_source, c.utm_medium, c.utm_campaign, c.utm_content,
       s.started AS has_checkout_started, s.events AS events_in_session
FROM spans s
LEFT JOIN campaigns c ON c.posthog_session_id = s.posthog_session_id
LEFT JOIN visitors v ON v.posthog_session_id = s.posthog_session_id
