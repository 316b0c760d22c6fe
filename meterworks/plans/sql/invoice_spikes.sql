-- Each customer's earliest invoice over three times the previous one.
WITH prev AS (
  SELECT i.id, i.customer_id, i.period_start, i.total_minor,
         (SELECT arg_max(p.total_minor, (p.period_start, p.id)) FROM invoices p
          WHERE p.customer_id = i.customer_id AND p.period_start < i.period_start) AS prev_total
  FROM invoices i),
cand AS (SELECT * FROM prev WHERE prev_total > 0 AND total_minor > 3 * prev_total)
SELECT customer_id, min(period_start) AS period_start,
       CAST(arg_min(total_minor, (period_start, id)) AS DOUBLE) AS value,
       CAST(3 * arg_min(prev_total, (period_start, id)) AS DOUBLE) AS threshold
FROM cand GROUP BY customer_id
