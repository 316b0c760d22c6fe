-- Customers who signed up in June 2026.
SELECT count(*) AS new_customers FROM customers
WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
