-- Offending values per table and rule, with the number of offending rows; repeated rows count once.
WITH d_customers AS (SELECT DISTINCT * FROM customers),
     d_api_keys AS (SELECT DISTINCT * FROM api_keys),
     d_price_plans AS (SELECT DISTINCT * FROM price_plans),
     d_plan_assignments AS (SELECT DISTINCT * FROM plan_assignments),
     d_usage_events AS (SELECT DISTINCT * FROM usage_events),
     d_invoices AS (SELECT DISTINCT * FROM invoices),
     d_invoice_line_items AS (SELECT DISTINCT * FROM invoice_line_items),
     d_anomaly_flags AS (SELECT DISTINCT * FROM anomaly_flags)
SELECT 'usage_events' AS table_name, 'duplicate_id' AS rule, id AS value, count(*) AS rows
FROM d_usage_events GROUP BY id
HAVING count(DISTINCT (request_id, customer_id, api_key_id, endpoint, units, "timestamp", status)) > 1
UNION ALL
SELECT 'usage_events', 'duplicate_request_id', request_id, count(*) FROM d_usage_events
GROUP BY request_id HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'usage_events', 'unknown_customer', customer_id, count(*) FROM d_usage_events
WHERE customer_id NOT IN (SELECT id FROM d_customers) GROUP BY ALL
UNION ALL
SELECT 'usage_events', 'unknown_key', api_key_id, count(*) FROM d_usage_events
WHERE api_key_id NOT IN (SELECT id FROM d_api_keys) GROUP BY ALL
UNION ALL
SELECT 'usage_events', 'bad_units', id, count(*) FROM d_usage_events WHERE units <= 0 GROUP BY ALL
UNION ALL
SELECT 'usage_events', 'bad_status', id, count(*) FROM d_usage_events
WHERE status IS NULL OR status NOT IN ('normal', 'late') GROUP BY ALL
UNION ALL
SELECT 'api_keys', 'unknown_customer', customer_id, count(*) FROM d_api_keys
WHERE customer_id NOT IN (SELECT id FROM d_customers) GROUP BY ALL
UNION ALL
SELECT 'plan_assignments', 'unknown_customer', customer_id, count(*) FROM d_plan_assignments
WHERE customer_id NOT IN (SELECT id FROM d_customers) GROUP BY ALL
UNION ALL
SELECT 'plan_assignments', 'unknown_plan', price_plan_id, count(*) FROM d_plan_assignments
WHERE price_plan_id NOT IN (SELECT id FROM d_price_plans) GROUP BY ALL
UNION ALL
SELECT 'invoices', 'duplicate_period',
       customer_id || '|' || strftime(period_start, '%Y-%m-%dT%H:%M:%SZ'), count(*)
FROM (SELECT * FROM d_invoices) GROUP BY customer_id, period_start HAVING count(*) > 1
UNION ALL
SELECT 'invoices', 'bad_status', id, count(*) FROM d_invoices
WHERE status IS NULL OR status NOT IN ('draft', 'issued', 'paid') GROUP BY ALL
UNION ALL
SELECT 'invoices', 'unknown_customer', customer_id, count(*) FROM d_invoices
WHERE customer_id NOT IN (SELECT id FROM d_customers) GROUP BY ALL
UNION ALL
SELECT 'invoice_line_items', 'unknown_invoice', invoice_id, count(*) FROM d_invoice_line_items
WHERE invoice_id NOT IN (SELECT id FROM d_invoices) GROUP BY ALL
UNION ALL
SELECT 'customers', 'duplicate_email', email, count(*) FROM (SELECT * FROM d_customers)
GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'anomaly_flags', 'unknown_customer', customer_id, count(*) FROM d_anomaly_flags
WHERE customer_id NOT IN (SELECT id FROM d_customers) GROUP BY ALL
