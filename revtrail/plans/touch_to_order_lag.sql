-- Hours from the winning touch to the order, per attribution method.
WITH lags AS (
    SELECT CASE w.tier WHEN 1 THEN 'exact_click_id' ELSE 'exact_affiliate_session' END AS attribution_method,
           (epoch_us(c.created_at) - epoch_us(w.event_at)) / 3600000000.0 AS lag
    FROM (@include(order_winners)) w
    JOIN (@include(latest_conversions)) c ON c.id = w.id
)
SELECT attribution_method, count(*) AS orders, count(*) FILTER (WHERE lag < 0) AS touch_after_order,
       avg(lag) AS avg_lag_hours, min(lag) AS min_lag_hours, max(lag) AS max_lag_hours
FROM lags GROUP BY 1
