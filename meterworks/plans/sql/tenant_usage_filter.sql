-- Each tenant's June events through its own keys matching the prefix pattern.
SELECT DISTINCT e.id, e.customer_id, e.api_key_id, e.endpoint, e.units, e."timestamp", e.status
FROM usage_events e
WHERE e."timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND e."timestamp" <= TIMESTAMPTZ '2026-06-30 23:59:59+00'
  AND EXISTS (SELECT 1 FROM api_keys k WHERE k.id = e.api_key_id AND k.customer_id = e.customer_id
              AND k.prefix ILIKE 'SK_%a%')
