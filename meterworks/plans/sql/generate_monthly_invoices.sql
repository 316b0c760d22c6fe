-- June 2026 invoices for billable customers without any June invoice, with nested lines.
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
  SELECT c.id AS customer_id, arg_max(a.price_plan_id, a.assigned_at) AS plan_id
  FROM customers c JOIN a ON a.customer_id = c.id
   AND a.assigned_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  WHERE c.id NOT IN (SELECT customer_id FROM invoices
                     WHERE period_start = TIMESTAMPTZ '2026-06-01 00:00:00+00')
  GROUP BY c.id),
ev AS (SELECT DISTINCT * FROM usage_events),
u AS (SELECT customer_id, sum(units) AS units FROM ev
      WHERE status = 'normal' AND "timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
        AND "timestamp" < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
raw AS (
  SELECT p.customer_id, s.tier_index, s.prev, s.price,
         CASE WHEN s.cap IS NULL THEN greatest(coalesce(u.units, 0) - s.off, 0)
              ELSE least(s.cap, greatest(coalesce(u.units, 0) - s.off, 0)) END AS units
  FROM plan p LEFT JOIN u USING (customer_id) JOIN sched s ON s.plan_id = p.plan_id),
lines AS (
  SELECT customer_id, tier_index, CAST(units AS BIGINT) AS units, price AS unit_price_minor,
         CAST(units * price AS BIGINT) AS total_minor,
         CASE WHEN prev = 0 AND price = 0 THEN 'First ' || units || ' units (free tier)'
              WHEN prev = 0 THEN 'First ' || units || ' units'
              ELSE 'Next ' || units || ' units at $' || printf('%.3f', price / 1000.0) END AS description
  FROM raw WHERE units > 0),
agg AS (
  SELECT customer_id, sum(total_minor) AS total,
         list({'tier_index': tier_index, 'description': description, 'units': units,
               'unit_price_minor': unit_price_minor, 'total_minor': total_minor}
              ORDER BY tier_index) AS lines
  FROM lines GROUP BY customer_id)
SELECT p.customer_id, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS period_start,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS period_end, 'issued' AS status,
       CAST(coalesce(agg.total, 0) AS BIGINT) AS total_minor,
       CAST(coalesce(len(agg.lines), 0) AS INTEGER) AS line_count,
       coalesce(agg.lines, []) AS lines
FROM plan p LEFT JOIN agg USING (customer_id)
