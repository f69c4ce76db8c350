-- Connected identity groups: every node with the smallest node of its component.
WITH RECURSIVE row_nodes AS (
    SELECT list_filter(['click:' || affiliate_click_id, 'affsession:' || affiliate_session_id,
                        'session:' || posthog_session_id, 'visitor:' || posthog_distinct_id],
                       lambda x: x IS NOT NULL) AS nodes
    FROM touches
    UNION ALL
    SELECT list_filter(['session:' || session_id, 'visitor:' || distinct_id],
                       lambda x: x IS NOT NULL) FROM web_sessions
    UNION ALL
    SELECT list_filter(['user:' || tracknow_user_id, 'visitor:' || posthog_distinct_id],
                       lambda x: x IS NOT NULL) FROM identity_links
),
star AS (
    SELECT DISTINCT unnest(nodes) AS n, list_min(nodes) AS anchor FROM row_nodes WHERE len(nodes) > 0
),
edges AS (
    SELECT n AS a, anchor AS b FROM star WHERE n <> anchor
    UNION
    SELECT anchor, n FROM star WHERE n <> anchor
),
nodes AS (SELECT DISTINCT n FROM star),
reach(node, label) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node WHERE r.label < e.b
),
labels AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
