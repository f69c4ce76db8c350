-- NULL counts and half-even percentages of the order and session columns.
WITH counts AS (
    SELECT 'checkouts' AS source, column_name, null_count,
           (SELECT count(*) FROM checkouts) AS total
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM checkouts)
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'web_sessions', column_name, null_count, (SELECT count(*) FROM web_sessions)
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM web_sessions)
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
)
SELECT source, column_name, null_count,
       round_even(100.0 * null_count / total, 1) AS null_pct
FROM counts WHERE null_count > 0
