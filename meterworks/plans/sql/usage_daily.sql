-- Per tenant and UTC day with events: units, events and late events.
SELECT customer_id, CAST("timestamp" AS DATE) AS day, CAST(sum(units) AS BIGINT) AS units,
       count(*) AS events, count(*) FILTER (WHERE status = 'late') AS late_events
FROM (SELECT DISTINCT * FROM usage_events) GROUP BY ALL
