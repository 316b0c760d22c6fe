-- Usage in the hour before the last complete hour and none in it.
WITH ev AS (SELECT DISTINCT * FROM usage_events),
w AS (SELECT customer_id, date_trunc('hour', "timestamp") AS window_start, sum(units) AS units_total
      FROM ev WHERE status = 'normal' GROUP BY ALL)
SELECT DISTINCT customer_id, 0.0 AS value, 1.0 AS threshold FROM w
WHERE window_start = TIMESTAMPTZ '2026-06-30 16:00:00+00' AND units_total > 0
  AND customer_id NOT IN (SELECT customer_id FROM w
                          WHERE window_start = TIMESTAMPTZ '2026-06-30 17:00:00+00' AND units_total > 0)
