-- Normal units per customer with a plan and 2026 month, January to June.
WITH months AS (
  SELECT CAST(x AS TIMESTAMPTZ) AS period_start
  FROM unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) t(x)),
a AS (SELECT DISTINCT customer_id, price_plan_id, assigned_at FROM plan_assignments),
billable AS (
  SELECT DISTINCT c.id AS customer_id, m.period_start
  FROM customers c CROSS JOIN months m
  JOIN a ON a.customer_id = c.id AND a.assigned_at <= m.period_start),
ev AS (SELECT DISTINCT * FROM usage_events),
u AS (SELECT customer_id, date_trunc('month', "timestamp") AS period_start, sum(units) AS units
      FROM ev WHERE status = 'normal' GROUP BY ALL)
SELECT b.customer_id, b.period_start, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM billable b LEFT JOIN u USING (customer_id, period_start)
