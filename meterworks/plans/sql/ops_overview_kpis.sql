-- The operator overview at 2026-06-30 18:30 over 30 days.
WITH k AS (SELECT
  (SELECT count(*) FROM customers) AS customers,
  (SELECT count(*) FROM customers WHERE created_at < TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY) AS prev_customers,
  (SELECT CAST(coalesce(sum(total_minor), 0) AS BIGINT) FROM invoices WHERE status = 'paid'
     AND period_end >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY) AS revenue_minor,
  (SELECT CAST(coalesce(sum(total_minor), 0) AS BIGINT) FROM invoices WHERE status = 'paid'
     AND period_end >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 60 DAY
     AND period_end < TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY) AS prev_revenue_minor,
  (SELECT count(*) FROM invoices WHERE status IN ('draft', 'issued')) AS open_invoices,
  (SELECT count(*) FROM anomaly_flags WHERE resolved_at IS NULL
     AND flagged_at >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY) AS active_anomalies,
  (SELECT count(*) FROM anomaly_flags WHERE resolved_at IS NULL
     AND flagged_at >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 60 DAY
     AND flagged_at < TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY) AS prev_active_anomalies,
  (SELECT count(*) FROM anomaly_flags WHERE resolved_at IS NULL) AS total_open_anomalies)
SELECT *,
  CASE WHEN prev_customers <> 0 THEN (customers - prev_customers) / abs(prev_customers) * 100.0 END AS customers_change_pct,
  CASE WHEN prev_revenue_minor <> 0 THEN (revenue_minor - prev_revenue_minor) / abs(prev_revenue_minor) * 100.0 END AS revenue_change_pct,
  CASE WHEN prev_active_anomalies <> 0 THEN (active_anomalies - prev_active_anomalies) / abs(prev_active_anomalies) * 100.0 END AS anomalies_change_pct
FROM k
