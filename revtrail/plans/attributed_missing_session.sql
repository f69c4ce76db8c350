-- Attributed orders whose winning touch names no web session in the table.
SELECT w.id AS tracknow_order_id,
       CASE w.tier WHEN 1 THEN 'exact_click_id' ELSE 'exact_affiliate_session' END AS attribution_method,
       w.event_id AS winner_event_id, w.posthog_session_id AS winner_session_id
FROM (@include(order_winners)) w
WHERE w.posthog_session_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = w.posthog_session_id)
