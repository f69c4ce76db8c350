-- Sessions, attributed orders, commission and conversion rate per campaign key.
WITH s AS (
    SELECT utm_source, utm_medium, utm_campaign, count(DISTINCT session_id) AS sessions
    FROM web_sessions GROUP BY 1, 2, 3
),
o AS (
    SELECT utm_source, utm_medium, utm_campaign, count(*) AS orders,
           SUM(commission_gbp) AS commission
    FROM (@include(conversion_attribution)) WHERE attribution_status = 'attributed'
    GROUP BY 1, 2, 3
)
SELECT COALESCE(s.utm_source, o.utm_source) AS utm_source,
       COALESCE(s.utm_medium, o.utm_medium) AS utm_medium,
       COALESCE(s.utm_campaign, o.utm_campaign) AS utm_campaign,
       COALESCE(s.sessions, 0) AS sessions, COALESCE(o.orders, 0) AS orders,
       CAST(COALESCE(o.commission, 0) AS DECIMAL(18,3)) AS commission,
       CASE WHEN COALESCE(s.sessions, 0) > 0 THEN CAST(COALESCE(o.orders, 0) AS DOUBLE) / s.sessions END
           AS conversion_rate
FROM s FULL OUTER JOIN o
  ON s.utm_source IS NOT DISTINCT FROM o.utm_source
 AND s.utm_medium IS NOT DISTINCT FROM o.utm_medium
 AND s.utm_campaign IS NOT DISTINCT FROM o.utm_campaign
