-- Events since 2026-06-30 00:00 UTC by hour of day, with the earliest peak hour.
WITH h AS (SELECT CAST(x AS INTEGER) AS h FROM range(24) t(x)),
e AS (SELECT hour("timestamp") AS h, count(*) AS n FROM (SELECT DISTINCT * FROM usage_events)
      WHERE "timestamp" >= TIMESTAMPTZ '2026-06-30 00:00:00+00' GROUP BY ALL),
j AS (SELECT h.h, coalesce(e.n, 0) AS events FROM h LEFT JOIN e USING (h)),
pk AS (SELECT h FROM j WHERE events > 0 ORDER BY events DESC, h LIMIT 1)
SELECT lpad(CAST(j.h AS VARCHAR), 2, '0') AS hour, j.events,
       (SELECT lpad(CAST(h AS VARCHAR), 2, '0') FROM pk) AS peak_hour
FROM j
