-- Latest assignment at or before each 2026 month start, January to June.
WITH months AS (
  SELECT CAST(x AS TIMESTAMPTZ) AS period_start
  FROM unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) t(x)),
a AS (SELECT DISTINCT customer_id, price_plan_id, assigned_at FROM plan_assignments),
ranked AS (
  SELECT c.id AS customer_id, m.period_start, a.price_plan_id, a.assigned_at,
         row_number() OVER (PARTITION BY c.id, m.period_start ORDER BY a.assigned_at DESC) AS rn
  FROM customers c CROSS JOIN months m
  JOIN a ON a.customer_id = c.id AND a.assigned_at <= m.period_start)
SELECT r.customer_id, r.period_start, r.price_plan_id, p.name AS plan_name, r.assigned_at
FROM ranked r LEFT JOIN price_plans p ON p.id = r.price_plan_id
WHERE r.rn = 1
