-- Winning bridge row of each order: click match (tier 1) before affiliate-session
-- match (tier 2), then newest event_at, then largest event_id; one OR join.
WITH conversions AS (@include(latest_conversions)),
bridge AS (@include(identity_bridge)),
candidates AS (
    SELECT c.id, b.event_id, b.event_at, b.posthog_session_id,
           CASE WHEN b.affiliate_click_id = c.click_id THEN 1 ELSE 2 END AS tier
    FROM conversions c
    JOIN bridge b
      ON b.affiliate_click_id = c.click_id
      OR b.affiliate_session_id = c.affiliate_session_id
)
SELECT id, event_id, event_at, posthog_session_id, tier FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY tier, event_at DESC, event_id DESC) AS rn
    FROM candidates)
WHERE rn = 1
