-- June 2026 totals per tenant, zeros for tenants without events.
WITH ev AS (SELECT DISTINCT * FROM usage_events
            WHERE "timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
              AND "timestamp" <= TIMESTAMPTZ '2026-06-30 23:59:59.999999+00'),
g AS (SELECT customer_id, sum(units) AS units, count(*) AS events,
             count(*) FILTER (WHERE status = 'late') AS late_events,
             count(DISTINCT endpoint) AS endpoints FROM ev GROUP BY ALL)
SELECT c.id AS customer_id, CAST(coalesce(units, 0) AS BIGINT) AS units,
       coalesce(events, 0) AS events, coalesce(late_events, 0) AS late_events,
       coalesce(endpoints, 0) AS endpoints
FROM customers c LEFT JOIN g ON g.customer_id = c.id
