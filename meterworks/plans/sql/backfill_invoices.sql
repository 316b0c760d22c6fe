-- Every month before July 2026 with usage and no invoice, billed with status by age.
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
ev AS (SELECT DISTINCT * FROM usage_events),
m AS (
  SELECT customer_id, date_trunc('month', "timestamp") AS period_start, sum(units) AS units
  FROM ev WHERE "timestamp" < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
todo AS (
  SELECT m.*, m.period_start + INTERVAL 1 MONTH AS period_end FROM m
  WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = m.customer_id
                    AND i.period_start = m.period_start)),
at_start AS (
  SELECT t.customer_id, t.period_start, arg_max(a.price_plan_id, a.assigned_at) AS plan_id
  FROM todo t JOIN a ON a.customer_id = t.customer_id AND a.assigned_at <= t.period_start
  GROUP BY ALL),
firsts AS (SELECT customer_id, arg_min(price_plan_id, assigned_at) AS plan_id,
                  min(assigned_at) AS first_at FROM a GROUP BY ALL),
plan AS (
  SELECT t.customer_id, t.period_start, t.period_end, t.units,
         coalesce(at_start.plan_id, CASE WHEN f.first_at >= t.period_start AND f.first_at < t.period_end
                                     THEN f.plan_id END) AS plan_id
  FROM todo t LEFT JOIN at_start USING (customer_id, period_start)
  LEFT JOIN firsts f ON f.customer_id = t.customer_id),
billable AS (SELECT * FROM plan WHERE plan_id IS NOT NULL),
raw AS (
  SELECT b.customer_id, b.period_start, s.tier_index, s.prev, s.price,
         CASE WHEN s.cap IS NULL THEN greatest(b.units - s.off, 0)
              ELSE least(s.cap, greatest(b.units - s.off, 0)) END AS units
  FROM billable b JOIN sched s ON s.plan_id = b.plan_id),
lines AS (
  SELECT customer_id, period_start, tier_index, CAST(units AS BIGINT) AS units,
         price AS unit_price_minor, CAST(units * price AS BIGINT) AS total_minor,
         CASE WHEN prev = 0 AND price = 0 THEN 'First ' || units || ' units (free tier)'
              WHEN prev = 0 THEN 'First ' || units || ' units'
              ELSE 'Next ' || units || ' units at $' || printf('%.3f', price / 1000.0) END AS description
  FROM raw WHERE units > 0),
agg AS (
  SELECT customer_id, period_start, sum(total_minor) AS total,
         list({'tier_index': tier_index, 'description': description, 'units': units,
               'unit_price_minor': unit_price_minor, 'total_minor': total_minor}
              ORDER BY tier_index) AS lines
  FROM lines GROUP BY ALL)
SELECT b.customer_id, b.period_start, b.period_end,
       CASE WHEN b.period_end < TIMESTAMPTZ '2026-07-01 06:00:00+00' - INTERVAL 14 DAY THEN 'paid'
            WHEN b.period_end < TIMESTAMPTZ '2026-07-01 06:00:00+00' - INTERVAL 3 DAY THEN 'issued'
            ELSE 'draft' END AS status,
       CAST(coalesce(agg.total, 0) AS BIGINT) AS total_minor,
       CAST(coalesce(len(agg.lines), 0) AS INTEGER) AS line_count,
       coalesce(agg.lines, []) AS lines
FROM billable b LEFT JOIN agg USING (customer_id, period_start)
