-- Per tenant: 30-day totals, change against the prior 30 days and the peak day.
WITH ev AS (SELECT DISTINCT * FROM usage_events),
cur AS (SELECT * FROM ev WHERE "timestamp" >= TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 30 DAY
                           AND "timestamp" <= TIMESTAMPTZ '2026-06-30 12:30:00+00'),
prev AS (SELECT customer_id, sum(units) AS units FROM ev
         WHERE "timestamp" >= TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 60 DAY
           AND "timestamp" <= TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 30 DAY GROUP BY ALL),
g AS (SELECT customer_id, sum(units) AS units, count(*) AS events,
             count(*) FILTER (WHERE status = 'late') AS late_events,
             count(DISTINCT endpoint) AS endpoints FROM cur GROUP BY ALL),
d AS (SELECT customer_id, CAST("timestamp" AS DATE) AS day, sum(units) AS units FROM cur GROUP BY ALL),
pk AS (SELECT customer_id, day, units FROM d
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, day) = 1)
SELECT c.id AS customer_id, CAST(coalesce(g.units, 0) AS BIGINT) AS units,
       coalesce(g.events, 0) AS events, coalesce(g.late_events, 0) AS late_events,
       coalesce(g.endpoints, 0) AS endpoints,
       CASE WHEN coalesce(prev.units, 0) <> 0
            THEN (coalesce(g.units, 0) - prev.units) / abs(prev.units) * 100.0 END AS units_change_pct,
       pk.day AS peak_day, CAST(pk.units AS BIGINT) AS peak_units
FROM customers c LEFT JOIN g ON g.customer_id = c.id LEFT JOIN prev ON prev.customer_id = c.id
LEFT JOIN pk ON pk.customer_id = c.id
