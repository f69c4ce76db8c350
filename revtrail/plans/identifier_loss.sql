-- Orders without an affiliate session, and what the touches of their click hold.
SELECT o.id AS tracknow_order_id, o.click_id, o.referral_bonus AS commission_gbp,
       CASE WHEN o.click_id IS NULL THEN 'no_click'
            WHEN count(t.event_id) = 0 THEN 'click_not_tracked'
            WHEN count(t.affiliate_session_id) = 0 THEN 'session_not_captured'
            ELSE 'lost_after_capture' END AS loss_stage,
       CASE WHEN count(DISTINCT t.affiliate_session_id) = 1 THEN min(t.affiliate_session_id) END
           AS recovered_session_id
FROM (@include(latest_conversions)) o
LEFT JOIN touches t ON t.affiliate_click_id = o.click_id
WHERE o.affiliate_session_id IS NULL
GROUP BY o.id, o.click_id, o.referral_bonus
