-- Canonical conversions: newest version of each order in staged columns.
SELECT id AS tracknow_order_id, created_at, click_id, affiliate_session_id, firm_id, status,
       order_price, referral_bonus, coupon_used, trading_platform, first_order,
       user_id AS tracknow_user_id, status IS NOT DISTINCT FROM 'active' AS is_active_conversion
FROM (@include(latest_conversions))
