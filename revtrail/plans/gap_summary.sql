-- Orders missing an affiliate session ID and the commission affected.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE affiliate_session_id IS NULL) AS missing_rows,
       CASE WHEN count(*) > 0 THEN
           CAST(count(*) FILTER (WHERE affiliate_session_id IS NULL) AS DOUBLE) / count(*) END AS gap_rate,
       CAST(COALESCE(SUM(referral_bonus) FILTER (WHERE affiliate_session_id IS NULL), 0)
            AS DECIMAL(18,3)) AS affected_commission,
       CAST(COALESCE(SUM(referral_bonus), 0) AS DECIMAL(18,3)) AS total_commission,
       CASE WHEN COALESCE(SUM(referral_bonus), 0) <> 0 THEN
           CAST(COALESCE(SUM(referral_bonus) FILTER (WHERE affiliate_session_id IS NULL), 0) AS DOUBLE)
           / CAST(SUM(referral_bonus) AS DOUBLE) END AS affected_share
FROM checkouts
