-- Newest usable touch per (affiliate click, web session), labelled by its strongest identifier.
SELECT event_id, event_at, affiliate_click_id, affiliate_session_id, posthog_session_id,
       posthog_distinct_id, gclid, fbclid, utm_source, utm_medium, utm_campaign, utm_content,
       CASE WHEN affiliate_click_id IS NOT NULL THEN 'exact_click_id'
            WHEN affiliate_session_id IS NOT NULL THEN 'exact_affiliate_session'
            ELSE 'user_fallback' END AS match_method,
       CAST(CASE WHEN affiliate_click_id IS NOT NULL THEN 1
                 WHEN affiliate_session_id IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS match_priority
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY affiliate_click_id, posthog_session_id
        ORDER BY event_at DESC, event_id DESC) AS rn
    FROM touches
    WHERE affiliate_click_id IS NOT NULL OR affiliate_session_id IS NOT NULL
       OR posthog_distinct_id IS NOT NULL)
WHERE rn = 1
