-- Conversion attribution fact table.  The winners come from one OR join over the
-- bridge, which checks the tiered single-key joins of the Spark plan independently.
WITH conversions AS (@include(latest_conversions)),
winners AS (@include(order_winners)),
sessions AS (@include(session_lookup))
SELECT
    c.id AS tracknow_order_id,
    c.created_at AS conversion_at,
    c.firm_id,
    f.name AS firm_name,
    c.click_id,
    c.affiliate_session_id,
    c.user_id AS tracknow_user_id,
    s.session_id AS posthog_session_id,
    s.distinct_id AS posthog_distinct_id,
    s.channel,
    s.gclid,
    s.fbclid,
    s.utm_source,
    s.utm_medium,
    s.utm_campaign,
    s.utm_content AS ad_id,
    c.order_price,
    c.referral_bonus AS commission_gbp,
    c.status AS conversion_status,
    CASE WHEN w.id IS NOT NULL THEN 'attributed' ELSE 'unattributed' END AS attribution_status,
    CASE w.tier WHEN 1 THEN 'exact_click_id' WHEN 2 THEN 'exact_affiliate_session' END
        AS attribution_method
FROM conversions c
LEFT JOIN winners w ON w.id = c.id
LEFT JOIN sessions s ON s.session_id = w.posthog_session_id
LEFT JOIN firms f ON f.id = c.firm_id
