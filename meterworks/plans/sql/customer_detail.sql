-- Each customer with its invoices and credits, each newest first.
WITH credits AS (
  SELECT r.seq, r.idempotency_key, r.customer_id, r.amount_minor, r.reason,
         r.actor_id AS created_by, r.received_at AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY seq) AS n
        FROM ops_requests WHERE kind = 'credit' AND amount_minor > 0
          AND customer_id IN (SELECT id FROM customers)) r
  WHERE r.n = 1),
i AS (SELECT customer_id, list({'id': id, 'period_start': period_start, 'status': status,
                                'total_minor': total_minor} ORDER BY period_start DESC, id DESC) AS l
      FROM invoices GROUP BY ALL),
k AS (SELECT customer_id, list({'idempotency_key': idempotency_key, 'amount_minor': amount_minor,
                                'reason': reason, 'created_at': created_at}
                               ORDER BY created_at DESC, idempotency_key DESC) AS l
      FROM credits GROUP BY ALL)
SELECT c.id, c.name, c.email, c.created_at, coalesce(i.l, []) AS invoices, coalesce(k.l, []) AS credits
FROM customers c LEFT JOIN i ON i.customer_id = c.id LEFT JOIN k ON k.customer_id = c.id
