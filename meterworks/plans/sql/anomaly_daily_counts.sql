-- Flags in twelve rolling 24-hour buckets ending at 2026-06-30 18:30.
WITH b AS (SELECT CAST(x AS INTEGER) AS bucket FROM range(12) t(x)),
f AS (SELECT CAST(floor(epoch_us(TIMESTAMPTZ '2026-06-30 18:30:00+00' - flagged_at) / 86400000000.0) AS INTEGER) AS bucket
      FROM anomaly_flags
      WHERE flagged_at <= TIMESTAMPTZ '2026-06-30 18:30:00+00'
        AND flagged_at > TIMESTAMPTZ '2026-06-30 18:30:00+00' - INTERVAL 12 DAY)
SELECT b.bucket, TIMESTAMPTZ '2026-06-30 18:30:00+00' - (b.bucket + 1) * INTERVAL 1 DAY AS bucket_start,
       count(f.bucket) AS flags
FROM b LEFT JOIN f USING (bucket) GROUP BY b.bucket
