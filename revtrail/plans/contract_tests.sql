-- The project's 34 column tests over the staged and built models.
WITH conversions AS (@include(latest_conversions)),
bridge AS (@include(identity_bridge)),
facts AS (@include(conversion_attribution)),
checks AS (@include(dq_commission_checks)),
results AS (
    SELECT 'stg_checkouts' AS model, 'tracknow_order_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM checkouts WHERE id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_checkouts' AS model, 'tracknow_order_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT id FROM checkouts WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_checkouts' AS model, 'firm_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM checkouts WHERE firm_id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_checkouts' AS model, 'status' AS column_name, 'accepted_values' AS rule,
           (SELECT count(DISTINCT status) FROM checkouts WHERE status IS NOT NULL AND status NOT IN ('active', 'refunded', 'denied')) AS failures
    UNION ALL
    SELECT 'stg_sessions' AS model, 'session_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM web_sessions WHERE session_id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_sessions' AS model, 'session_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_sessions' AS model, 'posthog_distinct_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM web_sessions WHERE distinct_id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_sessions' AS model, 'session_date' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM web_sessions WHERE session_date IS NULL) AS failures
    UNION ALL
    SELECT 'stg_ledger' AS model, 'commission_date' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM ledger WHERE commission_date IS NULL) AS failures
    UNION ALL
    SELECT 'stg_ledger' AS model, 'firm_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM ledger WHERE firm_id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_ledger' AS model, 'commission_amount' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM ledger WHERE commission_amount IS NULL) AS failures
    UNION ALL
    SELECT 'stg_touches' AS model, 'event_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM touches WHERE event_id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_touches' AS model, 'event_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT event_id FROM touches WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_touches' AS model, 'event_at' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM touches WHERE event_at IS NULL) AS failures
    UNION ALL
    SELECT 'conversions' AS model, 'tracknow_order_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM conversions WHERE id IS NULL) AS failures
    UNION ALL
    SELECT 'conversions' AS model, 'tracknow_order_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT id FROM conversions WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'conversions' AS model, 'firm_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM conversions WHERE firm_id IS NULL) AS failures
    UNION ALL
    SELECT 'session_attributes' AS model, 'posthog_session_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM web_sessions WHERE session_id IS NULL) AS failures
    UNION ALL
    SELECT 'session_attributes' AS model, 'posthog_session_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'session_attributes' AS model, 'posthog_distinct_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM web_sessions WHERE distinct_id IS NULL) AS failures
    UNION ALL
    SELECT 'bridge' AS model, 'event_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM bridge WHERE event_id IS NULL) AS failures
    UNION ALL
    SELECT 'bridge' AS model, 'match_method' AS column_name, 'accepted_values' AS rule,
           (SELECT count(DISTINCT match_method) FROM bridge WHERE match_method IS NOT NULL AND match_method NOT IN ('exact_click_id', 'exact_affiliate_session', 'user_fallback')) AS failures
    UNION ALL
    SELECT 'bridge' AS model, 'match_priority' AS column_name, 'accepted_values' AS rule,
           (SELECT count(DISTINCT match_priority) FROM bridge WHERE match_priority IS NOT NULL AND match_priority NOT IN (1, 2, 3, 99)) AS failures
    UNION ALL
    SELECT 'attribution' AS model, 'tracknow_order_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM facts WHERE tracknow_order_id IS NULL) AS failures
    UNION ALL
    SELECT 'attribution' AS model, 'tracknow_order_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT tracknow_order_id FROM facts WHERE tracknow_order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'conversion_facts' AS model, 'tracknow_order_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM facts WHERE tracknow_order_id IS NULL) AS failures
    UNION ALL
    SELECT 'conversion_facts' AS model, 'tracknow_order_id' AS column_name, 'unique' AS rule,
           (SELECT count(*) FROM (SELECT tracknow_order_id FROM facts WHERE tracknow_order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'conversion_facts' AS model, 'firm_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM facts WHERE firm_id IS NULL) AS failures
    UNION ALL
    SELECT 'commission_daily' AS model, 'commission_date' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM ledger WHERE commission_date IS NULL) AS failures
    UNION ALL
    SELECT 'commission_daily' AS model, 'firm_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM ledger WHERE firm_id IS NULL) AS failures
    UNION ALL
    SELECT 'dq_checks' AS model, 'check_name' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM checks WHERE check_name IS NULL) AS failures
    UNION ALL
    SELECT 'dq_checks' AS model, 'check_run_at' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM checks WHERE check_run_at IS NULL) AS failures
    UNION ALL
    SELECT 'dq_checks' AS model, 'severity' AS column_name, 'accepted_values' AS rule,
           (SELECT count(DISTINCT severity) FROM checks WHERE severity IS NOT NULL AND severity NOT IN ('P1', 'P2', 'P3')) AS failures
    UNION ALL
    SELECT 'dq_checks' AS model, 'status' AS column_name, 'accepted_values' AS rule,
           (SELECT count(DISTINCT status) FROM checks WHERE status IS NOT NULL AND status NOT IN ('PASS', 'FAIL')) AS failures
)
SELECT model, column_name, rule, failures,
       CASE WHEN failures > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM results
