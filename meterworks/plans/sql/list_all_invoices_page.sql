-- First 100 invoices of known customers, newest first, with the total.
WITH named AS (SELECT i.*, c.name AS customer_name FROM invoices i JOIN customers c ON c.id = i.customer_id)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, customer_id,
       customer_name, period_start, status, total_minor, created_at,
       (SELECT count(*) FROM named) AS total
FROM named QUALIFY rank <= 100
