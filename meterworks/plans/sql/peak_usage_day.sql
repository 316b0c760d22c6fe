-- Each tenant's busiest UTC day, the earliest on ties.
WITH d AS (SELECT customer_id, CAST("timestamp" AS DATE) AS day, sum(units) AS units
           FROM (SELECT DISTINCT * FROM usage_events) GROUP BY ALL)
SELECT customer_id, day, CAST(units AS BIGINT) AS units FROM d
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, day) = 1
