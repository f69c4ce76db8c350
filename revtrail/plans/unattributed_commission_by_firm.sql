-- Per firm, orders and commission no touch was credited with.
SELECT firm_id, any_value(firm_name) AS firm_name, count(*) AS orders,
       count(*) FILTER (WHERE attribution_status = 'unattributed') AS unattributed_orders,
       CAST(COALESCE(SUM(commission_gbp) FILTER (WHERE attribution_status = 'unattributed'), 0)
            AS DECIMAL(18,3)) AS unattributed_commission,
       CAST(COALESCE(SUM(commission_gbp), 0) AS DECIMAL(18,3)) AS total_commission,
       CASE WHEN COALESCE(SUM(commission_gbp), 0) <> 0 THEN
           CAST(COALESCE(SUM(commission_gbp) FILTER (WHERE attribution_status = 'unattributed'), 0)
                AS DOUBLE) / CAST(SUM(commission_gbp) AS DOUBLE) END AS unattributed_share
FROM (@include(conversion_attribution)) GROUP BY firm_id
