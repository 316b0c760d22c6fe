-- Open signals, open count and latest flag per customer.
SELECT f.customer_id, any_value(c.name) AS name, list_sort(list(DISTINCT f.signal_type)) AS signals,
       count(*) AS open_flags, max(f.flagged_at) AS latest_flagged_at
FROM anomaly_flags f LEFT JOIN customers c ON c.id = f.customer_id
WHERE f.resolved_at IS NULL GROUP BY f.customer_id
