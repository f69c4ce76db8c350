-- Orders missing an affiliate session, with nine columns.
SELECT id AS tracknow_order_id, created_at, click_id, affiliate_session_id,
       user_id AS tracknow_user_id, status, referral_bonus, first_order, account_size
FROM checkouts WHERE affiliate_session_id IS NULL
