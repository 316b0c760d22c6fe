-- Paid revenue per UTC date of period_end over the 90 dates ending 2026-06-30.
WITH days AS (SELECT CAST(x AS DATE) AS day
              FROM unnest(generate_series(DATE '2026-04-02', DATE '2026-06-30', INTERVAL 1 DAY)) t(x)),
r AS (SELECT CAST(period_end AS DATE) AS day, sum(total_minor) AS revenue FROM invoices
      WHERE status = 'paid' AND period_end >= TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 90 DAY
      GROUP BY ALL),
j AS (SELECT days.day, CAST(coalesce(r.revenue, 0) AS BIGINT) AS revenue_minor FROM days LEFT JOIN r USING (day))
SELECT day, revenue_minor, (SELECT revenue_minor FROM j WHERE day = DATE '2026-06-29') AS yesterday_minor FROM j
