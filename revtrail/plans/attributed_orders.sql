-- Attributed orders with method, affiliate session and user.
SELECT tracknow_order_id, attribution_status, attribution_method AS match_method,
       affiliate_session_id, tracknow_user_id
FROM (@include(conversion_attribution)) WHERE attribution_status = 'attributed'
