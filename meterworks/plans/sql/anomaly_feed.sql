-- Newest four open flags of the 30 days up to 2026-06-30 18:30, with severity.
SELECT CAST(row_number() OVER (ORDER BY flagged_at DESC, id DESC) AS INTEGER) AS rank, id,
       customer_id, signal_type,
       CASE WHEN signal_type IN ('usage_spike', 'invoice_spike') THEN 'high'
            WHEN signal_type IN ('usage_drop', 'request_id_flood') THEN 'med' ELSE 'low' END AS severity,
       flagged_at
FROM anomaly_flags
WHERE resolved_at IS NULL
  AND flagged_at >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY
  AND flagged_at <= TIMESTAMPTZ '2026-06-30 18:30:00+00'
QUALIFY rank <= 4
