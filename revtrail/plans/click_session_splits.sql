-- Affiliate clicks seen in two or more web sessions.
SELECT affiliate_click_id, count(DISTINCT posthog_session_id) AS web_sessions, count(*) AS touches,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM touches WHERE affiliate_click_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT posthog_session_id) >= 2
