-- Percent of each category within each flag value, per dimension.
WITH long AS (
    SELECT 'status' AS dimension, affiliate_session_id IS NULL AS flag, status AS category
    FROM checkouts WHERE status IS NOT NULL
    UNION ALL
    SELECT 'first_order', affiliate_session_id IS NULL, CAST(first_order AS VARCHAR)
    FROM checkouts WHERE first_order IS NOT NULL
    UNION ALL
    SELECT 'account_size', affiliate_session_id IS NULL, account_size
    FROM checkouts WHERE account_size IS NOT NULL
),
flags AS (SELECT dimension, flag, count(*) AS total FROM long GROUP BY 1, 2),
cats AS (SELECT DISTINCT dimension, category FROM long),
cells AS (SELECT dimension, flag, category, count(*) AS n FROM long GROUP BY 1, 2, 3)
SELECT f.dimension, f.flag AS missing_affiliate_session, c.category,
       round_even(100.0 * COALESCE(x.n, 0) / f.total, 1) AS pct
FROM flags f
JOIN cats c ON c.dimension = f.dimension
LEFT JOIN cells x ON x.dimension = f.dimension AND x.flag = f.flag AND x.category = c.category
