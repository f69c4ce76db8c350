-- Refunded and denied shares of orders per firm.
SELECT firm_id, count(*) AS orders,
       count(*) FILTER (WHERE conversion_status = 'refunded') AS refunded,
       count(*) FILTER (WHERE conversion_status = 'denied') AS denied,
       count(*) FILTER (WHERE conversion_status IS NULL
                        OR conversion_status NOT IN ('active', 'refunded', 'denied')) AS other_status,
       CAST(count(*) FILTER (WHERE conversion_status = 'refunded') AS DOUBLE) / count(*) AS refund_rate,
       CAST(COALESCE(SUM(commission_gbp) FILTER (WHERE conversion_status = 'refunded'), 0)
            AS DECIMAL(18,3)) AS refunded_commission
FROM (@include(conversion_attribution)) GROUP BY firm_id
