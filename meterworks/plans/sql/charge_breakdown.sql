-- Each customer's monthly charge split over its keys and endpoints by units.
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
months AS (
  SELECT customer_id, date_trunc('month', "timestamp") AS month, sum(units) AS units
  FROM (SELECT DISTINCT * FROM usage_events) WHERE status = 'normal' GROUP BY ALL),
own AS (
  SELECT m.customer_id, m.month, arg_max(a.price_plan_id, a.assigned_at) AS plan_id
  FROM months m JOIN a ON a.customer_id = m.customer_id AND a.assigned_at <= m.month GROUP BY ALL),
charge AS (SELECT customer_id, month, sum(price * CASE WHEN cap IS NULL THEN greatest(units - off, 0)
                   ELSE least(cap, greatest(units - off, 0)) END) AS total
           FROM months JOIN own USING (customer_id, month) JOIN sched USING (plan_id) GROUP BY ALL),
part AS (
  SELECT customer_id, date_trunc('month', "timestamp") AS month, api_key_id,
         lower(regexp_replace(trim(split_part(endpoint, '?', 1), E' \t\n\r'), '/$', '')) AS endpoint,
         sum(units) AS units, count(*) AS events
  FROM (SELECT DISTINCT * FROM usage_events) WHERE status = 'normal' GROUP BY ALL)
SELECT p.customer_id, CAST(p.month AS DATE) AS month, p.api_key_id, p.endpoint, CAST(p.units AS BIGINT) AS units, p.events,
       CASE WHEN coalesce(c.total, 0) = 0 THEN 0.0 ELSE CAST(c.total * p.units AS DOUBLE) / m.units END AS charge_minor
FROM part p JOIN months m USING (customer_id, month) LEFT JOIN charge c USING (customer_id, month)
