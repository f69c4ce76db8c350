-- Attribution with a third tier through identity links from affiliate user to visitor.
WITH conversions AS (@include(latest_conversions)),
bridge AS (@include(identity_bridge)),
direct AS (@include(order_winners)),
links AS (SELECT DISTINCT tracknow_user_id, posthog_distinct_id FROM identity_links),
by_user AS (
    SELECT c.id, b.event_id, b.event_at, b.posthog_session_id, 3 AS tier
    FROM conversions c
    JOIN links l ON l.tracknow_user_id = c.user_id
    JOIN bridge b ON b.posthog_distinct_id = l.posthog_distinct_id
    WHERE c.id NOT IN (SELECT id FROM direct)
),
fallback AS (
    SELECT id, event_id, event_at, posthog_session_id, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_at DESC, event_id DESC) AS rn
        FROM by_user)
    WHERE rn = 1
),
winners AS (SELECT * FROM direct UNION ALL SELECT * FROM fallback),
sessions AS (@include(session_lookup))
SELECT
    c.id AS tracknow_order_id, c.created_at AS conversion_at, c.firm_id, f.name AS firm_name,
    c.click_id, c.affiliate_session_id, c.user_id AS tracknow_user_id,
    s.session_id AS posthog_session_id, s.distinct_id AS posthog_distinct_id, s.channel,
    s.gclid, s.fbclid, s.utm_source, s.utm_medium, s.utm_campaign, s.utm_content AS ad_id,
    c.order_price, c.referral_bonus AS commission_gbp, c.status AS conversion_status,
    CASE WHEN w.id IS NOT NULL THEN 'attributed' ELSE 'unattributed' END AS attribution_status,
    CASE w.tier WHEN 1 THEN 'exact_click_id' WHEN 2 THEN 'exact_affiliate_session'
                WHEN 3 THEN 'user_fallback' END AS attribution_method
FROM conversions c
LEFT JOIN winners w ON w.id = c.id
LEFT JOIN sessions s ON s.session_id = w.posthog_session_id
LEFT JOIN firms f ON f.id = c.firm_id
