-- Newest version of each order: newest created_at, ties to the row first in
-- ascending order of the remaining columns, NULLs last.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY created_at DESC NULLS LAST, click_id ASC NULLS LAST,
                 affiliate_session_id ASC NULLS LAST, firm_id ASC NULLS LAST,
                 status ASC NULLS LAST, order_price ASC NULLS LAST,
                 referral_bonus ASC NULLS LAST, coupon_used ASC NULLS LAST,
                 trading_platform ASC NULLS LAST, first_order ASC NULLS LAST,
                 user_id ASC NULLS LAST, account_size ASC NULLS LAST) AS rn
    FROM checkouts)
WHERE rn = 1
