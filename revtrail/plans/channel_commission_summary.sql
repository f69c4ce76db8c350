-- Orders, attributed orders and commission per conversion day and channel.
SELECT CAST(timezone('UTC', conversion_at) AS DATE) AS conversion_date, channel,
       count(*) AS orders,
       count(*) FILTER (WHERE attribution_status = 'attributed') AS attributed_orders,
       CAST(COALESCE(SUM(commission_gbp), 0) AS DECIMAL(18,3)) AS commission,
       CAST(COALESCE(SUM(commission_gbp) FILTER (WHERE conversion_status = 'active'), 0)
            AS DECIMAL(18,3)) AS active_commission
FROM (@include(conversion_attribution)) GROUP BY 1, 2
