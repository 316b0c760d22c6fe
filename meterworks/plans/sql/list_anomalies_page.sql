-- First 100 flags of known customers, newest first; the total counts open flags.
WITH named AS (SELECT f.*, c.name AS customer_name FROM anomaly_flags f JOIN customers c ON c.id = f.customer_id)
SELECT CAST(row_number() OVER (ORDER BY flagged_at DESC, id DESC) AS INTEGER) AS rank, id, customer_id,
       customer_name, signal_type, value, threshold, flagged_at, resolved_at,
       (SELECT count(*) FROM named WHERE resolved_at IS NULL) AS open_total
FROM named QUALIFY rank <= 100
