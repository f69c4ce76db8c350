-- Orders per match method, unattributed orders as the NULL group.
SELECT attribution_method AS match_method, count(*) AS conversions
FROM (@include(conversion_attribution)) GROUP BY 1
