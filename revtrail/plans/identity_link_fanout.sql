-- Visitors linked to several users and users linked to several visitors.
SELECT 'visitor' AS side, posthog_distinct_id AS identifier,
       count(DISTINCT tracknow_user_id) AS partners, count(*) AS links
FROM identity_links WHERE tracknow_user_id IS NOT NULL AND posthog_distinct_id IS NOT NULL
GROUP BY 2 HAVING count(DISTINCT tracknow_user_id) >= 2
UNION ALL
SELECT 'user', tracknow_user_id, count(DISTINCT posthog_distinct_id), count(*)
FROM identity_links WHERE tracknow_user_id IS NOT NULL AND posthog_distinct_id IS NOT NULL
GROUP BY 2 HAVING count(DISTINCT posthog_distinct_id) >= 2
