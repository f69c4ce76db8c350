-- Row counts, key uniqueness and click overlap against expected values.
WITH obs AS (
    SELECT 'checkout_rows' AS assertion, (SELECT count(*) FROM checkouts) AS observed, 100 AS expected
    UNION ALL SELECT 'session_rows', (SELECT count(*) FROM web_sessions), 200
    UNION ALL SELECT 'duplicate_order_ids',
        (SELECT count(*) FROM (SELECT id FROM checkouts WHERE id IS NOT NULL
                               GROUP BY id HAVING count(*) > 1)), 0
    UNION ALL SELECT 'duplicate_session_ids',
        (SELECT count(*) FROM (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL
                               GROUP BY session_id HAVING count(*) > 1)), 0
    UNION ALL SELECT 'exact_click_matches', (SELECT shared_keys FROM (@include(key_overlap))), 0
)
SELECT assertion, observed, expected,
       CASE WHEN observed = expected THEN 'PASS' ELSE 'FAIL' END AS result
FROM obs
