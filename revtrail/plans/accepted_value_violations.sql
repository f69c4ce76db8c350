-- Values outside the declared lists, with row counts.
WITH bridge AS (@include(identity_bridge)),
checks AS (@include(dq_commission_checks))
SELECT 'stg_checkouts' AS model, 'status' AS column_name, status AS value, count(*) AS rows
FROM checkouts WHERE status IS NOT NULL AND status NOT IN ('active', 'refunded', 'denied') GROUP BY 3
UNION ALL
SELECT 'bridge', 'match_method', match_method, count(*) FROM bridge
WHERE match_method NOT IN ('exact_click_id', 'exact_affiliate_session', 'user_fallback') GROUP BY 3
UNION ALL
SELECT 'bridge', 'match_priority', CAST(match_priority AS VARCHAR), count(*) FROM bridge
WHERE match_priority NOT IN (1, 2, 3, 99) GROUP BY 3
UNION ALL
SELECT 'dq_checks', 'severity', severity, count(*) FROM checks
WHERE severity NOT IN ('P1', 'P2', 'P3') GROUP BY 3
UNION ALL
SELECT 'dq_checks', 'status', status, count(*) FROM checks
WHERE status NOT IN ('PASS', 'FAIL') GROUP BY 3
