-- The buyer's sessions since their last earlier order, by who held each visitor then.
WITH sessions AS (@include(single_sessions)),
held AS (
    SELECT s.*, coalesce(
        (SELECT min(tracknow_user_id) FROM identity_links l
         WHERE l.posthog_distinct_id = s.distinct_id AND l.linked_at = (
             SELECT max(linked_at) FROM identity_links n
             WHERE n.posthog_distinct_id = s.distinct_id AND n.linked_at <= s.session_start_at)),
        (SELECT min(tracknow_user_id) FROM identity_links l
         WHERE l.posthog_distinct_id = s.distinct_id AND l.linked_at = (
             SELECT min(linked_at) FROM identity_links n
             WHERE n.posthog_distinct_id = s.distinct_id))) AS holder
    FROM sessions s WHERE session_start_at IS NOT NULL),
orders AS (
    SELECT id AS tracknow_order_id, user_id,
           (SELECT min(created_at) FROM checkouts c WHERE c.id = newest.id) AS ordered_at
    FROM (@include(latest_conversions)) newest),
spans AS (
    SELECT *, (SELECT max(e.ordered_at) FROM orders e
               WHERE e.user_id = o.user_id AND e.ordered_at < o.ordered_at) AS previous_at
    FROM orders o)
SELECT tracknow_order_id, o.user_id, ordered_at,
       coalesce(list(channel ORDER BY session_start_at, session_id)
                FILTER (session_id IS NOT NULL), []) AS channels,
       count(DISTINCT distinct_id) AS visitors, min(session_start_at) AS first_session_at
FROM spans o LEFT JOIN held s
  ON s.holder = o.user_id AND s.session_start_at <= o.ordered_at
     AND (o.previous_at IS NULL OR s.session_start_at > o.previous_at)
GROUP BY ALL
