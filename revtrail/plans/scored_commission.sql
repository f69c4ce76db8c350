-- Every ledger row with the sum and count of up to seven preceding amounts.
SELECT commission_date, firm_id, firm_name, commission_amount AS a,
       SUM(commission_amount) OVER w AS s, COUNT(commission_amount) OVER w AS n
FROM ledger
WINDOW w AS (PARTITION BY firm_id
             ORDER BY commission_date ASC, commission_amount ASC NULLS FIRST
             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
