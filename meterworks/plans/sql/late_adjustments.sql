-- Late usage missed by issued or paid invoices, priced as the change in graduated price.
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
ev AS (SELECT DISTINCT * FROM usage_events WHERE status = 'late'),
inv AS (SELECT * FROM invoices WHERE status IN ('issued', 'paid')),
late AS (
  SELECT i.id AS invoice_id, sum(e.units) AS late_units
  FROM inv i JOIN ev e ON e.customer_id = i.customer_id
   AND e."timestamp" >= i.period_start AND e."timestamp" < i.period_end GROUP BY i.id),
billed AS (SELECT invoice_id, sum(units) AS billed_units FROM invoice_line_items GROUP BY ALL),
base AS (
  SELECT i.id AS invoice_id, i.customer_id, i.period_start, coalesce(b.billed_units, 0) AS billed_units,
         l.late_units,
         (SELECT arg_max(a.price_plan_id, a.assigned_at) FROM a
          WHERE a.customer_id = i.customer_id AND a.assigned_at <= i.period_start) AS plan_id
  FROM inv i JOIN late l ON l.invoice_id = i.id LEFT JOIN billed b ON b.invoice_id = i.id
  WHERE l.late_units > 0),
priced AS (
  SELECT b.invoice_id,
         sum(s.price * CASE WHEN s.cap IS NULL THEN greatest(b.billed_units + b.late_units - s.off, 0)
                            ELSE least(s.cap, greatest(b.billed_units + b.late_units - s.off, 0)) END) AS p_all,
         sum(s.price * CASE WHEN s.cap IS NULL THEN greatest(b.billed_units - s.off, 0)
                            ELSE least(s.cap, greatest(b.billed_units - s.off, 0)) END) AS p_billed
  FROM base b JOIN sched s ON s.plan_id = b.plan_id GROUP BY b.invoice_id)
SELECT b.invoice_id, b.customer_id, b.period_start, CAST(b.billed_units AS BIGINT) AS billed_units,
       CAST(b.late_units AS BIGINT) AS late_units,
       CAST(coalesce(p.p_all, 0) - coalesce(p.p_billed, 0) AS BIGINT) AS adjustment_minor,
       coalesce(p.p_all, 0) - coalesce(p.p_billed, 0) > 100000 AS needs_review
FROM base b LEFT JOIN priced p USING (invoice_id)
WHERE b.plan_id IS NOT NULL
