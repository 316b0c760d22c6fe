-- Latest seven events, latest three invoices and newest unpaid invoice per tenant.
WITH ev AS (SELECT DISTINCT id, customer_id, "timestamp" FROM usage_events),
e AS (SELECT customer_id, list(id ORDER BY "timestamp" DESC, id DESC) AS ids FROM ev GROUP BY ALL),
i AS (SELECT customer_id, list(id ORDER BY period_start DESC, id DESC) AS ids FROM invoices GROUP BY ALL),
u AS (SELECT customer_id, arg_max(id, (period_start, id)) AS unpaid FROM invoices
      WHERE status IN ('draft', 'issued') GROUP BY ALL)
SELECT c.id AS customer_id, coalesce(e.ids[1:7], []) AS recent_events,
       coalesce(i.ids[1:3], []) AS recent_invoices, u.unpaid AS unpaid_invoice
FROM customers c LEFT JOIN e ON e.customer_id = c.id LEFT JOIN i ON i.customer_id = c.id
LEFT JOIN u ON u.customer_id = c.id
