-- Orders and commission per UTC day among orders missing an affiliate session.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_date, count(*) AS conversions,
       CAST(COALESCE(SUM(referral_bonus), 0) AS DECIMAL(18,3)) AS commission
FROM checkouts WHERE affiliate_session_id IS NULL GROUP BY 1
