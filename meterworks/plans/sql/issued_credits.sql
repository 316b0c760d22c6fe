-- Credits created: the first valid request per idempotency key.
WITH cr AS (
  SELECT r.*, CASE WHEN r.amount_minor IS NULL OR r.amount_minor <= 0 THEN 'invalid_amount'
                   WHEN r.customer_id NOT IN (SELECT id FROM customers) THEN 'unknown_customer' END AS bad
  FROM ops_requests r WHERE r.kind = 'credit'),
orig AS (SELECT idempotency_key, seq AS credit_seq, customer_id AS c_customer, amount_minor AS c_amount
         FROM cr WHERE bad IS NULL
         QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY seq) = 1),
credits AS (SELECT c.* FROM cr c JOIN orig o ON o.credit_seq = c.seq),
ov AS (
  SELECT r.seq, r.received_at, r.actor_id, r.actor_email, r.reason, r.invoice_id, r.item_id, r.total_minor,
         l.total_minor AS stored_total,
         CASE WHEN r.total_minor IS NULL OR r.total_minor < 0 THEN 'invalid_total'
              WHEN i.id IS NULL THEN 'invoice_not_found'
              WHEN i.status = 'paid' THEN 'invoice_paid'
              WHEN l.id IS NULL OR l.invoice_id <> r.invoice_id THEN 'line_not_found' END AS bad
  FROM ops_requests r LEFT JOIN invoices i ON i.id = r.invoice_id
  LEFT JOIN invoice_line_items l ON l.id = r.item_id
  WHERE r.kind = 'override'),
acc AS (SELECT *, coalesce(lag(total_minor) OVER (PARTITION BY item_id ORDER BY seq), stored_total) AS before_total
        FROM ov WHERE bad IS NULL)
SELECT seq, idempotency_key, customer_id, amount_minor, reason, actor_id AS created_by, received_at AS created_at
FROM credits
