-- Daily attributed share of orders against a floor of 0.5.
WITH daily AS (
    SELECT CAST(timezone('UTC', conversion_at) AS DATE) AS d, count(*) AS orders,
           count(*) FILTER (WHERE attribution_status = 'attributed') AS attributed
    FROM (@include(conversion_attribution))
    GROUP BY 1
)
SELECT 'attribution_completeness' AS check_name,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS check_run_at,
       CASE WHEN CAST(attributed AS DOUBLE) / orders >= 0.5 THEN 'P3' ELSE 'P2' END AS severity,
       CAST(attributed AS DOUBLE) / orders AS observed_value,
       CAST(0.5 AS DOUBLE) AS threshold,
       CASE WHEN CAST(attributed AS DOUBLE) / orders >= 0.5 THEN 'PASS' ELSE 'FAIL' END AS status,
       concat('Date: ', strftime(d, '%Y-%m-%d'), ', attributed: ', CAST(attributed AS VARCHAR),
              ' of ', CAST(orders AS VARCHAR)) AS details
FROM daily
