-- Sign-ups per rolling week (week 0 oldest) over 12 weeks to 2026-06-30 18:30.
WITH w AS (SELECT CAST(x AS INTEGER) AS week FROM range(12) t(x)),
c AS (SELECT 11 - CAST(floor(epoch_us(TIMESTAMPTZ '2026-06-30 18:30:00+00' - created_at) / 604800000000.0) AS INTEGER) AS week
      FROM customers WHERE created_at <= TIMESTAMPTZ '2026-06-30 18:30:00+00'
        AND created_at > TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 84 DAY),
g AS (SELECT w.week, count(c.week) AS signups FROM w LEFT JOIN c USING (week) GROUP BY w.week)
SELECT week, signups, CAST(sum(signups) OVER (ORDER BY week) AS BIGINT) AS cumulative FROM g
