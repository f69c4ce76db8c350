-- One-row integrity summary of orders and sessions.
SELECT (SELECT count(*) FROM checkouts) AS checkout_rows,
       (SELECT count(*) FROM web_sessions) AS session_rows,
       (SELECT count(*) FROM checkouts WHERE affiliate_session_id IS NULL) AS missing_affiliate_session,
       (SELECT count(*) FROM checkouts WHERE click_id IS NULL) AS missing_click_id,
       (SELECT count(*) FROM web_sessions WHERE has_tracknow_conversion) AS converting_sessions,
       (SELECT shared_keys FROM (@include(key_overlap))) AS exact_click_matches
