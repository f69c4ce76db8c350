-- Commission per order month and firm: closing versions against current versions.
WITH versions AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY id)) AS order_month,
           date_trunc('month', created_at) AS version_month,
           CASE WHEN status = 'active' THEN COALESCE(referral_bonus, 0) ELSE 0 END AS amount
    FROM checkouts
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, version_month = order_month
        ORDER BY created_at DESC NULLS LAST, click_id ASC NULLS LAST,
                 affiliate_session_id ASC NULLS LAST, firm_id ASC NULLS LAST,
                 status ASC NULLS LAST, order_price ASC NULLS LAST,
                 referral_bonus ASC NULLS LAST, coupon_used ASC NULLS LAST,
                 trading_platform ASC NULLS LAST, first_order ASC NULLS LAST,
                 user_id ASC NULLS LAST, account_size ASC NULLS LAST) AS place
    FROM versions
),
kept AS (SELECT * FROM ranked WHERE place = 1),
entries AS (
    SELECT id, order_month, firm_id, amount AS closing, 0 AS current
    FROM kept WHERE version_month = order_month
    UNION ALL
    SELECT id, order_month, firm_id, 0, amount
    FROM kept k
    WHERE version_month > order_month
       OR NOT EXISTS (SELECT 1 FROM kept o WHERE o.id = k.id AND o.version_month > o.order_month)
),
orders AS (
    SELECT id, order_month, firm_id, sum(closing) AS closing, sum(current) AS current
    FROM entries GROUP BY id, order_month, firm_id
)
SELECT CAST(order_month AS DATE) AS order_month, firm_id, sum(closing) AS closing_commission,
       sum(current) AS current_commission, sum(current - closing) AS restatement,
       count(*) FILTER (WHERE closing <> current) AS changed_orders
FROM orders GROUP BY order_month, firm_id
