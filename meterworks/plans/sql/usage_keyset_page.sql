-- Per tenant, the 50 events just older than (2026-06-15, ''), newest first.
WITH ev AS (SELECT DISTINCT * FROM usage_events
            WHERE "timestamp" < TIMESTAMPTZ '2026-06-15 00:00:00+00'
               OR ("timestamp" = TIMESTAMPTZ '2026-06-15 00:00:00+00' AND id < '')),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
      FROM ev QUALIFY rank <= 50)
SELECT customer_id, rank, id, "timestamp", endpoint, units, status,
       count(*) OVER (PARTITION BY customer_id) = 50 AS has_next
FROM r
