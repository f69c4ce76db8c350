-- Raw orders breaking a staging rule, with the sorted rule names.
SELECT * FROM (
    SELECT *, list_filter([
        CASE WHEN firm_id IS NULL THEN 'firm_id_null' END,
        CASE WHEN id IS NULL THEN 'id_null' END,
        CASE WHEN status IS NOT NULL AND status NOT IN ('active', 'refunded', 'denied')
             THEN 'status_not_accepted' END], lambda x: x IS NOT NULL) AS reasons
    FROM checkouts)
WHERE len(reasons) > 0
