-- Affiliate sessions in touches that no bridge row carries.
WITH bridge AS (@include(identity_bridge))
SELECT affiliate_session_id, count(*) AS touch_rows,
       count(DISTINCT posthog_session_id) AS web_sessions_seen
FROM touches t
WHERE affiliate_session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bridge b WHERE b.affiliate_session_id = t.affiliate_session_id)
GROUP BY affiliate_session_id
