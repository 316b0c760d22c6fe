-- What each invoice should have charged, and the gap to its total by cause.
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
  SELECT i.id, arg_max(a.price_plan_id, a.assigned_at) AS plan_id
  FROM invoices i JOIN a ON a.customer_id = i.customer_id AND a.assigned_at <= i.period_start GROUP BY ALL),
line AS (SELECT invoice_id AS id, sum(units) AS b, sum(units * unit_price_minor) AS priced, sum(total_minor) AS total
         FROM invoice_line_items GROUP BY ALL),
used AS (
  SELECT i.id, sum(e.units) AS n
  FROM invoices i JOIN (SELECT DISTINCT * FROM usage_events) e
    ON e.customer_id = i.customer_id AND e."timestamp" >= i.period_start AND e."timestamp" < i.period_end
  WHERE e.status = 'normal' GROUP BY ALL),
amounts AS (
  SELECT i.id, unnest(['n', 'b']) AS kind, unnest([coalesce(u.n, 0), coalesce(l.b, 0)]) AS units
  FROM invoices i LEFT JOIN used u USING (id) LEFT JOIN line l USING (id)),
price AS (SELECT id, kind, sum(price * CASE WHEN cap IS NULL THEN greatest(units - off, 0)
                   ELSE least(cap, greatest(units - off, 0)) END) AS total
          FROM amounts JOIN plan USING (id) JOIN sched USING (plan_id) GROUP BY ALL),
both_prices AS (
  SELECT i.*, coalesce(n.total, 0) AS pn, coalesce(b.total, 0) AS pb, coalesce(l.priced, 0) AS priced, coalesce(l.total, 0) AS lines
  FROM invoices i LEFT JOIN price n ON n.id = i.id AND n.kind = 'n' LEFT JOIN price b ON b.id = i.id AND b.kind = 'b'
  LEFT JOIN line l ON l.id = i.id)
SELECT id AS invoice_id, customer_id, total_minor, CAST(pn AS BIGINT) AS expected_minor, CAST(pb - pn AS BIGINT) AS usage_gap,
       CAST(priced - pb AS BIGINT) AS pricing_gap, CAST(lines - priced AS BIGINT) AS override_gap,
       CAST(total_minor - lines AS BIGINT) AS header_gap
FROM both_prices
