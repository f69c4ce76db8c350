-- Distinct affiliate click IDs, landing-page click IDs, and those in both.
SELECT (SELECT count(DISTINCT click_id) FROM checkouts) AS left_keys,
       (SELECT count(DISTINCT click_id_from_url) FROM web_sessions) AS right_keys,
       (SELECT count(*) FROM (SELECT click_id FROM checkouts WHERE click_id IS NOT NULL
                              INTERSECT
                              SELECT click_id_from_url FROM web_sessions
                              WHERE click_id_from_url IS NOT NULL)) AS shared_keys
