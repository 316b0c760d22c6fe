-- Events of accepted batches, duplicate when the request id was stored or arrived earlier.
WITH docs AS (
  SELECT batch_id, seq, received_at, customer_id, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.events') = 'ARRAY'
              THEN json_extract(body, '$.events[*]') END AS evs
  FROM event_batches),
raw AS (
  SELECT d.batch_id, d.seq, d.received_at, d.customer_id, CAST(g.i - 1 AS INTEGER) AS pos, g.e
  FROM docs d, LATERAL (SELECT unnest(d.evs) AS e, generate_subscripts(d.evs, 1) AS i) g),
checked AS (
  SELECT *, coalesce(json_type(e) = 'OBJECT'
    AND json_type(e, '$.request_id') = 'VARCHAR'
    AND json_type(e, '$.api_key_id') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(e, '$.api_key_id'),
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND json_type(e, '$.endpoint') = 'VARCHAR'
    AND json_type(e, '$.units') IN ('UBIGINT', 'BIGINT')
    AND json_type(e, '$.timestamp') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(e, '$.timestamp'),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})')
    AND try_cast(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL, false) AS ok
  FROM raw),
wellformed AS (
  SELECT d.batch_id FROM docs d WHERE d.evs IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM checked c WHERE c.batch_id = d.batch_id AND NOT c.ok)),
events AS (
  SELECT c.batch_id, c.pos, c.seq, c.received_at, c.customer_id,
         json_extract_string(c.e, '$.request_id') AS request_id,
         json_extract_string(c.e, '$.api_key_id') AS api_key_id,
         json_extract_string(c.e, '$.endpoint') AS endpoint,
         CAST(json_extract(c.e, '$.units') AS BIGINT) AS units,
         CAST(json_extract_string(c.e, '$.timestamp') AS TIMESTAMPTZ) AS "timestamp"
  FROM checked c WHERE c.batch_id IN (SELECT batch_id FROM wellformed)),
bad AS (
  SELECT e.batch_id, e.pos,
         CASE WHEN NOT EXISTS (SELECT 1 FROM api_keys k WHERE k.id = e.api_key_id
                               AND k.customer_id = e.customer_id
                               AND (k.revoked_at IS NULL OR k.revoked_at > e.received_at))
              THEN 'invalid_key' WHEN e.units <= 0 THEN 'invalid_units' END AS reason
  FROM events e),
rejected AS (
  SELECT d.batch_id, d.seq, d.customer_id, 'malformed' AS reason, CAST(NULL AS INTEGER) AS bad_pos
  FROM docs d WHERE d.batch_id NOT IN (SELECT batch_id FROM wellformed)
  UNION ALL
  SELECT b.batch_id, any_value(d.seq), any_value(d.customer_id), arg_min(b.reason, b.pos), min(b.pos)
  FROM bad b JOIN docs d USING (batch_id) WHERE b.reason IS NOT NULL GROUP BY b.batch_id),
acc AS (SELECT * FROM events WHERE batch_id NOT IN (SELECT batch_id FROM rejected)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq, pos) AS n FROM acc)
SELECT batch_id, pos, request_id, customer_id,
       n > 1 OR request_id IN (SELECT request_id FROM usage_events) AS duplicate
FROM ranked
