-- Usage billed on keys that were not valid, and the charge it added.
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
k AS (SELECT DISTINCT id, customer_id, revoked_at FROM api_keys),
ev AS (
  SELECT e.customer_id, date_trunc('month', e."timestamp") AS month, e.units,
         CASE WHEN k.id IS NULL THEN 'unknown' WHEN k.customer_id <> e.customer_id THEN 'foreign'
              WHEN k.revoked_at <= e."timestamp" THEN 'revoked' ELSE 'valid' END AS kind
  FROM (SELECT DISTINCT * FROM usage_events) e LEFT JOIN k ON k.id = e.api_key_id WHERE e.status = 'normal'),
m AS (
  SELECT customer_id, month, sum(units) AS units, coalesce(sum(units) FILTER (WHERE kind = 'valid'), 0) AS valid,
         coalesce(sum(units) FILTER (WHERE kind = 'unknown'), 0) AS unknown_units,
         coalesce(sum(units) FILTER (WHERE kind = 'foreign'), 0) AS foreign_units,
         coalesce(sum(units) FILTER (WHERE kind = 'revoked'), 0) AS revoked_units
  FROM ev GROUP BY ALL HAVING bool_or(kind <> 'valid')),
own AS (
  SELECT m.customer_id, m.month, arg_max(a.price_plan_id, a.assigned_at) AS plan_id
  FROM m JOIN a ON a.customer_id = m.customer_id AND a.assigned_at <= m.month GROUP BY ALL),
refund AS (
  SELECT customer_id, month,
         sum(price * (least(coalesce(cap, units), greatest(units - off, 0))
                      - least(coalesce(cap, units), greatest(valid - off, 0)))) AS minor
  FROM m JOIN own USING (customer_id, month) JOIN sched USING (plan_id) GROUP BY ALL)
SELECT customer_id, CAST(month AS DATE) AS month, CAST(units AS BIGINT) AS units, CAST(unknown_units AS BIGINT) AS unknown_units,
       CAST(foreign_units AS BIGINT) AS foreign_units, CAST(revoked_units AS BIGINT) AS revoked_units,
       CAST(coalesce(minor, 0) AS BIGINT) AS refund_minor
FROM m LEFT JOIN refund USING (customer_id, month)
