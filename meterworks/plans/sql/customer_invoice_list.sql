-- Invoice headers per tenant, newest period first.
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY period_start DESC, id DESC) AS INTEGER) AS position,
       id, period_start, period_end, status, total_minor, created_at
FROM invoices
