-- Orders with several versions, their statuses and the kept status.
SELECT c.id, count(*) AS versions,
       list_sort(list_distinct(list(c.status))) AS statuses,
       min(c.created_at) AS first_created_at, max(c.created_at) AS last_created_at,
       any_value(k.status) AS kept_status,
       len(list_distinct(list(c.status))) >= 2 AS changed
FROM checkouts c
JOIN (@include(latest_conversions)) k ON k.id = c.id
GROUP BY c.id
HAVING count(*) >= 2
