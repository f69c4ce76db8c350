-- Repeated keys of orders, sessions and tracking events.
SELECT 'stg_checkouts' AS model, id AS key_value, count(*) AS occurrences
FROM checkouts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stg_sessions', session_id, count(*)
FROM web_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_touches', event_id, count(*)
FROM touches WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
