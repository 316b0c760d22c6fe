-- June 2026 close: new invoices with units, totals and the invoice-spike test.
WITH tiers AS (
  SELECT p.id AS plan_id, CAST(t.i - 1 AS INTEGER) AS tier_index,
         TRY_CAST(json_extract_string(t.tier, '$.up_to') AS BIGINT) AS up_to,
         TRY_CAST(json_extract_string(t.tier, '$.unit_price_minor') AS BIGINT) AS price
  FROM price_plans p,
       LATERAL (SELECT unnest(json_extract(p.tiers, '$[*]')) AS tier,
                       generate_subscripts(json_extract(p.tiers, '$[*]'), 1) AS i) t),
s1 AS (
  SELECT *, coalesce(last_value(up_to IGNORE NULLS) OVER w, 0) AS prev,
         coalesce(count(*) FILTER (WHERE up_to IS NULL) OVER w, 0) AS open_before
  FROM tiers WINDOW w AS (PARTITION BY plan_id ORDER BY tier_index
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s2 AS (SELECT *, CASE WHEN up_to IS NULL THEN NULL ELSE greatest(up_to - prev, 0) END AS cap
       FROM s1 WHERE open_before = 0),
sched AS (
  SELECT *, coalesce(sum(cap) OVER (PARTITION BY plan_id ORDER BY tier_index
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM s2),
a AS (SELECT DISTINCT customer_id, price_plan_id, assigned_at FROM plan_assignments),
plan AS (
  SELECT a.customer_id, arg_max(a.price_plan_id, a.assigned_at) AS plan_id
  FROM a WHERE a.assigned_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
   AND a.customer_id IN (SELECT id FROM customers)
   AND a.customer_id NOT IN (SELECT customer_id FROM invoices
                             WHERE period_start = TIMESTAMPTZ '2026-06-01 00:00:00+00')
  GROUP BY a.customer_id),
ev AS (SELECT DISTINCT * FROM usage_events),
u AS (SELECT customer_id, sum(units) AS units FROM ev
      WHERE status = 'normal' AND "timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
        AND "timestamp" < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
raw AS (
  SELECT p.customer_id, s.price,
         CASE WHEN s.cap IS NULL THEN greatest(coalesce(u.units, 0) - s.off, 0)
              ELSE least(s.cap, greatest(coalesce(u.units, 0) - s.off, 0)) END AS units
  FROM plan p LEFT JOIN u USING (customer_id) JOIN sched s ON s.plan_id = p.plan_id),
agg AS (SELECT customer_id, sum(units * price) AS total, count(*) AS n FROM raw
        WHERE units > 0 GROUP BY ALL),
prev AS (
  SELECT customer_id, arg_max(total_minor, (period_start, id)) AS prev_total
  FROM invoices WHERE period_start < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY ALL)
SELECT p.customer_id, CAST(coalesce(u.units, 0) AS BIGINT) AS units,
       CAST(coalesce(agg.total, 0) AS BIGINT) AS total_minor,
       CAST(coalesce(agg.n, 0) AS INTEGER) AS line_count,
       coalesce(prev.prev_total > 0 AND coalesce(agg.total, 0) > 3 * prev.prev_total, false) AS spike
FROM plan p LEFT JOIN u USING (customer_id) LEFT JOIN agg USING (customer_id)
LEFT JOIN prev USING (customer_id)
