-- Active keys per tenant, newest first.
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, name, prefix, created_at
FROM api_keys WHERE revoked_at IS NULL
