-- Normal units per customer and UTC hour over the whole table.
SELECT customer_id, date_trunc('hour', "timestamp") AS window_start,
       CAST(sum(units) AS BIGINT) AS units_total
FROM (SELECT DISTINCT * FROM usage_events) WHERE status = 'normal'
GROUP BY ALL
