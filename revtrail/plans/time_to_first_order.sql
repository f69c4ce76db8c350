-- Product-limit estimate of the days from a visitor's first session to its first order.
WITH visitors AS (
    SELECT arg_min(struct_pack(c := channel), (session_date, session_start_at IS NULL,
                   coalesce(session_start_at, TIMESTAMP '1970-01-01'), session_id)).c AS channel,
           min(session_date) AS first_date,
           min(session_date) FILTER (has_tracknow_conversion) AS order_date
    FROM (@include(single_sessions)) GROUP BY distinct_id),
observed AS (
    SELECT channel, order_date IS NOT NULL AS orders,
           coalesce(order_date, (SELECT max(session_date) FROM web_sessions)) - first_date AS days
    FROM visitors),
steps AS (
    SELECT channel, days, count(*) AS ordered,
           (SELECT count(*) FROM observed r
            WHERE r.channel IS NOT DISTINCT FROM o.channel AND r.days >= o.days) AS at_risk
    FROM observed o WHERE orders GROUP BY channel, days)
SELECT channel, days, at_risk, ordered,
       1 - (SELECT product(1 - p.ordered / p.at_risk) FROM steps p
            WHERE p.channel IS NOT DISTINCT FROM s.channel AND p.days <= s.days) AS share_ordered
FROM steps s
