-- Every entry of the four operator lists with its page, newest first.
WITH known AS (SELECT id AS customer_id FROM customers),
credits AS (
  SELECT seq, received_at FROM ops_requests SEMI JOIN known USING (customer_id)
  WHERE kind = 'credit' AND amount_minor > 0
  QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY seq) = 1),
entries AS (
  SELECT 'customers' AS list, id AS item_id, created_at AS sorted_at, NULL::BIGINT AS number FROM customers
  UNION ALL SELECT 'invoices', id, created_at, NULL FROM invoices SEMI JOIN known USING (customer_id)
  UNION ALL SELECT 'credits', CAST(seq AS VARCHAR), received_at, seq FROM credits
  UNION ALL SELECT 'anomalies', id, flagged_at, NULL FROM anomaly_flags SEMI JOIN known USING (customer_id)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY list ORDER BY sorted_at DESC, number DESC, item_id DESC) - 1 AS place,
         count(*) OVER (PARTITION BY list) AS n
  FROM entries)
SELECT list, place // 100 + 1 AS page, CAST(place % 100 + 1 AS INTEGER) AS rank, item_id, sorted_at,
       (place // 100 + 1) * 100 <= n AS has_next
FROM placed
