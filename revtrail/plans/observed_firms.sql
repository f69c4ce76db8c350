-- Distinct firm keys of the orders, NULL included.
SELECT DISTINCT firm_id FROM checkouts
