-- Share of rows carrying each of seven tracking identifiers.
WITH c AS (SELECT count(*) AS total, count(click_id) AS a, count(affiliate_session_id) AS b,
                  count(user_id) AS u FROM checkouts),
s AS (SELECT count(*) AS total, count(distinct_id) AS d, count(click_id_from_url) AS k,
             count(gclid) AS g, count(fbclid) AS f FROM web_sessions),
rows AS (
    SELECT 'checkouts click_id' AS field, a AS non_null, total FROM c
    UNION ALL SELECT 'checkouts affiliate_session_id', b, total FROM c
    UNION ALL SELECT 'checkouts user_id', u, total FROM c
    UNION ALL SELECT 'web_sessions distinct_id', d, total FROM s
    UNION ALL SELECT 'web_sessions click_id_from_url', k, total FROM s
    UNION ALL SELECT 'web_sessions gclid', g, total FROM s
    UNION ALL SELECT 'web_sessions fbclid', f, total FROM s
)
SELECT field, non_null, total,
       CASE WHEN total > 0 THEN round_even(100.0 * non_null / total, 1) END AS completeness_pct
FROM rows
