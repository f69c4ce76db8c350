-- Raw orders rolled up per UTC order date and firm, with firm names.
SELECT d.commission_date, d.firm_id, f.name AS firm_name, d.sales_amount, d.commission_amount
FROM (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS commission_date, firm_id,
           CAST(COALESCE(SUM(order_price), 0) AS DECIMAL(18,3)) AS sales_amount,
           CAST(COALESCE(SUM(referral_bonus), 0) AS DECIMAL(18,3)) AS commission_amount
    FROM checkouts
    WHERE firm_id IS NOT NULL
    GROUP BY 1, 2) d
LEFT JOIN firms f ON f.id = d.firm_id
