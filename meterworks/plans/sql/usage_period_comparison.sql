-- Per tenant and range, current against previous period, both ends closed.
WITH ev AS (SELECT DISTINCT * FROM usage_events),
spans AS (
  SELECT * FROM (VALUES
    ('7d', 'cur', TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 7 DAY, TIMESTAMPTZ '2026-06-30 12:30:00+00'),
    ('7d', 'prev', TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 14 DAY, TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 7 DAY),
    ('30d', 'cur', TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 30 DAY, TIMESTAMPTZ '2026-06-30 12:30:00+00'),
    ('30d', 'prev', TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 60 DAY, TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 30 DAY),
    ('90d', 'cur', TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 90 DAY, TIMESTAMPTZ '2026-06-30 12:30:00+00'),
    ('90d', 'prev', TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 180 DAY, TIMESTAMPTZ '2026-06-30 12:30:00+00' - INTERVAL 90 DAY),
    ('mtd', 'cur', TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2026-06-30 12:30:00+00'),
    ('mtd', 'prev', TIMESTAMPTZ '2026-05-01 00:00:00+00', TIMESTAMPTZ '2026-06-01 00:00:00+00')
  ) t(range, period, lo, hi)),
g AS (
  SELECT c.id AS customer_id, s.range, s.period,
         coalesce(sum(e.units), 0) AS units,
         count(e.id) FILTER (WHERE e.status = 'normal') AS events,
         count(e.id) FILTER (WHERE e.status = 'late') AS late,
         count(DISTINCT e.endpoint) AS endpoints
  FROM customers c CROSS JOIN spans s
  LEFT JOIN ev e ON e.customer_id = c.id AND e."timestamp" >= s.lo AND e."timestamp" <= s.hi
  GROUP BY ALL),
p AS (
  SELECT customer_id, range,
         max(units) FILTER (WHERE period = 'cur') AS cur_units, max(units) FILTER (WHERE period = 'prev') AS prev_units,
         max(events) FILTER (WHERE period = 'cur') AS cur_events, max(events) FILTER (WHERE period = 'prev') AS prev_events,
         max(late) FILTER (WHERE period = 'cur') AS cur_late, max(late) FILTER (WHERE period = 'prev') AS prev_late,
         max(endpoints) FILTER (WHERE period = 'cur') AS cur_endpoints,
         max(endpoints) FILTER (WHERE period = 'prev') AS prev_endpoints
  FROM g GROUP BY ALL)
SELECT customer_id, range, CAST(cur_units AS BIGINT) AS cur_units, CAST(prev_units AS BIGINT) AS prev_units,
       cur_events, prev_events, cur_late, prev_late, cur_endpoints, prev_endpoints,
       CASE WHEN prev_units <> 0 THEN (cur_units - prev_units) / abs(prev_units) * 100.0 END AS units_change_pct,
       CASE WHEN prev_events <> 0 THEN (cur_events - prev_events) / abs(prev_events) * 100.0 END AS events_change_pct
FROM p
