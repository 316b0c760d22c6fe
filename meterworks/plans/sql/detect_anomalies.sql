-- Spikes, drops and invoice spikes at 2026-06-30 18:30 without an open flag of their kind.
WITH ev AS (SELECT DISTINCT * FROM usage_events),
w AS (SELECT customer_id, date_trunc('hour', "timestamp") AS window_start, sum(units) AS units_total
      FROM ev WHERE status = 'normal' GROUP BY ALL),
h AS (SELECT customer_id, units_total AS units_h FROM w
      WHERE window_start = TIMESTAMPTZ '2026-06-30 17:00:00+00'),
hist AS (SELECT customer_id, count(*) AS n, sum(units_total) AS s FROM w
         WHERE window_start >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 30 DAY
           AND window_start < TIMESTAMPTZ '2026-06-30 17:00:00+00' GROUP BY ALL),
spikes AS (SELECT h.customer_id, 'usage_spike' AS signal_type, CAST(h.units_h AS DOUBLE) AS value,
                  10.0 * hist.s / hist.n AS threshold
           FROM h JOIN hist USING (customer_id) WHERE hist.s > 0 AND h.units_h * hist.n > 10 * hist.s),
drops AS (SELECT DISTINCT customer_id, 'usage_drop' AS signal_type, 0.0 AS value, 1.0 AS threshold FROM w
          WHERE window_start = TIMESTAMPTZ '2026-06-30 16:00:00+00' AND units_total > 0
            AND customer_id NOT IN (SELECT customer_id FROM w
                                    WHERE window_start = TIMESTAMPTZ '2026-06-30 17:00:00+00'
                                      AND units_total > 0)),
prev AS (
  SELECT i.customer_id, i.period_start, i.total_minor,
         (SELECT arg_max(p.total_minor, (p.period_start, p.id)) FROM invoices p
          WHERE p.customer_id = i.customer_id AND p.period_start < i.period_start) AS prev_total
  FROM invoices i),
inv AS (SELECT customer_id, 'invoice_spike' AS signal_type,
               CAST(arg_min(total_minor, period_start) AS DOUBLE) AS value,
               CAST(3 * arg_min(prev_total, period_start) AS DOUBLE) AS threshold
        FROM prev WHERE prev_total > 0 AND total_minor > 3 * prev_total GROUP BY customer_id),
cands AS (SELECT * FROM spikes UNION ALL SELECT * FROM drops UNION ALL SELECT * FROM inv)
SELECT c.*, TIMESTAMPTZ '2026-06-30 18:30:00+00' AS flagged_at FROM cands c
WHERE NOT EXISTS (SELECT 1 FROM anomaly_flags f WHERE f.customer_id = c.customer_id
                  AND f.signal_type = c.signal_type AND f.resolved_at IS NULL)
