-- Daily units of the 30 UTC dates ending 2026-06-30 per customer, zero-filled.
WITH days AS (SELECT CAST(x AS DATE) AS day
              FROM unnest(generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY)) t(x)),
d AS (SELECT customer_id, CAST("timestamp" AS DATE) AS day, sum(units) AS units
      FROM (SELECT DISTINCT * FROM usage_events)
      WHERE "timestamp" >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY GROUP BY ALL),
g AS (SELECT c.id AS customer_id, days.day, coalesce(d.units, 0) AS units
      FROM customers c CROSS JOIN days LEFT JOIN d ON d.customer_id = c.id AND d.day = days.day)
SELECT customer_id, day, CAST(units AS BIGINT) AS units,
       CAST(sum(units) OVER (PARTITION BY customer_id) AS BIGINT) AS total_30d,
       CAST(round(CAST(sum(units) FILTER (WHERE day >= DATE '2026-06-24') OVER (PARTITION BY customer_id)
                       AS DECIMAL(38, 6)) / 7) AS BIGINT) AS avg_7d
FROM g
