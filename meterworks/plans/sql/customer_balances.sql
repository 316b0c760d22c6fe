-- Lifetime billed, open balance and credit count per customer.
WITH credits AS (
  SELECT r.seq, r.idempotency_key, r.customer_id, r.amount_minor, r.reason,
         r.actor_id AS created_by, r.received_at AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY seq) AS n
        FROM ops_requests WHERE kind = 'credit' AND amount_minor > 0
          AND customer_id IN (SELECT id FROM customers)) r
  WHERE r.n = 1),
b AS (SELECT customer_id, sum(total_minor) AS billed,
             sum(total_minor) FILTER (WHERE status <> 'paid') AS open FROM invoices GROUP BY ALL),
k AS (SELECT customer_id, count(*) AS n FROM credits GROUP BY ALL)
SELECT c.id AS customer_id, CAST(coalesce(b.billed, 0) AS BIGINT) AS billed_minor,
       CAST(coalesce(b.open, 0) AS BIGINT) AS open_minor, coalesce(k.n, 0) AS credits
FROM customers c LEFT JOIN b ON b.customer_id = c.id LEFT JOIN k ON k.customer_id = c.id
