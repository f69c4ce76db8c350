-- Distinct events and visitors per UTC hour and exact event type.
SELECT date_trunc('hour', timezone('UTC', event_at)) AT TIME ZONE 'UTC' AS window_start,
       event_type, count(DISTINCT event_id) AS events,
       count(DISTINCT posthog_distinct_id) AS visitors
FROM touches GROUP BY 1, 2
