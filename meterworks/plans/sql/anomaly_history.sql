-- Flags of the hourly usage checks, with every customer tested at every hour.
WITH w AS (
  SELECT customer_id, date_trunc('hour', "timestamp") AS h, sum(units) AS units
  FROM (SELECT DISTINCT * FROM usage_events) WHERE status = 'normal' GROUP BY ALL),
past AS (
  SELECT w.customer_id, w.h, w.units, count(p.h) AS n, sum(p.units) AS s
  FROM w LEFT JOIN w p ON p.customer_id = w.customer_id AND p.h < w.h AND p.h >= w.h + INTERVAL 1 HOUR - INTERVAL 30 DAY
  GROUP BY ALL),
checks AS (
  SELECT c.customer_id, t.t, coalesce(now.units, 0) AS units, now.n, now.s,
         coalesce(now.s > 0 AND now.units * now.n > 10 * now.s, false) AS spike,
         coalesce(before.units, 0) > 0 AND coalesce(now.units, 0) <= 0 AS fell
  FROM (SELECT DISTINCT customer_id FROM w) c
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-01 01:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00',
                                            INTERVAL 1 HOUR)) AS t) t
  LEFT JOIN past now ON now.customer_id = c.customer_id AND now.h = t.t - INTERVAL 1 HOUR
  LEFT JOIN w before ON before.customer_id = c.customer_id AND before.h = t.t - INTERVAL 2 HOUR),
ends AS (
  SELECT *, lag(spike, 1, false) OVER (PARTITION BY customer_id ORDER BY t) AS open,
         min(CASE WHEN NOT spike THEN t END) OVER later AS calm, min(CASE WHEN units > 0 THEN t END) OVER later AS back
  FROM checks
  WINDOW later AS (PARTITION BY customer_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT customer_id, 'usage_spike' AS signal_type, t AS flagged_at, calm AS resolved_at, CAST(units AS DOUBLE) AS value,
       10 * CAST(s AS DOUBLE) / n AS threshold
FROM ends WHERE spike AND NOT open
UNION ALL
SELECT customer_id, 'usage_drop', t, back, 0.0::DOUBLE, 1.0::DOUBLE FROM ends WHERE fell
