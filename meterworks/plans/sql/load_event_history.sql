-- One loadable row per request id, the smallest (timestamp, id) winning.
WITH rows AS (SELECT DISTINCT * FROM usage_events
              WHERE units > 0 AND status IN ('normal', 'late')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY "timestamp", id) AS n
           FROM rows)
SELECT request_id, id, customer_id, api_key_id, endpoint, units, "timestamp", status,
       CAST(date_trunc('month', "timestamp") AS DATE) AS event_month
FROM ranked WHERE n = 1
