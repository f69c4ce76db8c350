-- Orders per combination of missing identifiers.
SELECT click_id IS NULL AS missing_click_id,
       affiliate_session_id IS NULL AS missing_affiliate_session,
       user_id IS NULL AS missing_user_id,
       count(*) AS conversions
FROM checkouts GROUP BY 1, 2, 3
