-- Units at the last complete hour over ten times the mean of the preceding 30 days' windows.
WITH ev AS (SELECT DISTINCT * FROM usage_events),
w AS (SELECT customer_id, date_trunc('hour', "timestamp") AS window_start, sum(units) AS units_total
      FROM ev WHERE status = 'normal' GROUP BY ALL),
h AS (SELECT customer_id, units_total AS units_h FROM w
      WHERE window_start = TIMESTAMPTZ '2026-06-30 17:00:00+00'),
hist AS (SELECT customer_id, count(*) AS n, sum(units_total) AS s FROM w
         WHERE window_start >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY
           AND window_start < TIMESTAMPTZ '2026-06-30 17:00:00+00' GROUP BY ALL)
SELECT h.customer_id, CAST(h.units_h AS DOUBLE) AS value, 10.0 * hist.s / hist.n AS threshold
FROM h JOIN hist USING (customer_id)
WHERE hist.s > 0 AND h.units_h * hist.n > 10 * hist.s
