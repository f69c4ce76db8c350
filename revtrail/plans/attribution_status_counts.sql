-- Orders per attribution status.
SELECT attribution_status, count(*) AS conversions
FROM (@include(conversion_attribution)) GROUP BY 1
