-- All records of one tenant.
WITH tenant AS (SELECT min(id) AS id FROM customers WHERE email = 'billing@hyperion-sandbox.example'),
own AS (SELECT * FROM invoices WHERE customer_id = (SELECT id FROM tenant))
SELECT DISTINCT 'event' AS kind, id, NULL::VARCHAR AS invoice_id, status, units, NULL::BIGINT AS total_minor
FROM usage_events WHERE customer_id = (SELECT id FROM tenant)
UNION ALL SELECT 'invoice', id, NULL, status, NULL, total_minor FROM own
UNION ALL SELECT 'line', id, invoice_id, NULL, units, total_minor FROM invoice_line_items
WHERE invoice_id IN (SELECT id FROM own)
