-- Each invoice's billed units against the normal and late units of its period.
WITH ev AS (SELECT DISTINCT * FROM usage_events),
u AS (
  SELECT i.id AS invoice_id,
         sum(e.units) FILTER (WHERE e.status = 'normal') AS normal_units,
         sum(e.units) FILTER (WHERE e.status = 'late') AS late_units
  FROM invoices i JOIN ev e ON e.customer_id = i.customer_id
   AND e."timestamp" >= i.period_start AND e."timestamp" < i.period_end
  GROUP BY i.id),
b AS (SELECT invoice_id, sum(units) AS billed_units FROM invoice_line_items GROUP BY ALL)
SELECT i.id AS invoice_id, i.customer_id, i.period_start, i.status,
       CAST(coalesce(u.normal_units, 0) AS BIGINT) AS normal_units,
       CAST(coalesce(u.late_units, 0) AS BIGINT) AS late_units,
       CAST(coalesce(b.billed_units, 0) AS BIGINT) AS billed_units,
       CAST(coalesce(u.normal_units, 0) - coalesce(b.billed_units, 0) AS BIGINT) AS drift_units
FROM invoices i LEFT JOIN u ON u.invoice_id = i.id LEFT JOIN b ON b.invoice_id = i.id
