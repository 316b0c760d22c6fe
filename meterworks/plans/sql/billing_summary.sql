-- Distinct events, invoices and total billed per known customer.
WITH ev AS (SELECT customer_id, count(DISTINCT id) AS events FROM usage_events GROUP BY ALL),
inv AS (SELECT customer_id, count(*) AS invoices, sum(total_minor) AS billed FROM invoices GROUP BY ALL)
SELECT c.id AS customer_id, c.name, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
       CAST(coalesce(inv.invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(inv.billed, 0) AS BIGINT) AS billed_minor
FROM customers c LEFT JOIN ev ON ev.customer_id = c.id LEFT JOIN inv ON inv.customer_id = c.id
