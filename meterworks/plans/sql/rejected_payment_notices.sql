-- Notices failing the signature check or the body check.
WITH k AS (SELECT 'whsec_synthetic_4f1d9c0b7e2a46a8b35c' AS secret),
pads AS (
  SELECT unhex(array_to_string(list_transform(range(64), lambda i: printf('%02x',
           xor(CASE WHEN i < length(secret) THEN ascii(substr(secret, CAST(i AS INTEGER) + 1, 1)) ELSE 0 END, 54))), '')) AS ipad,
         unhex(array_to_string(list_transform(range(64), lambda i: printf('%02x',
           xor(CASE WHEN i < length(secret) THEN ascii(substr(secret, CAST(i AS INTEGER) + 1, 1)) ELSE 0 END, 92))), '')) AS opad
  FROM k),
checked AS (
  SELECT l.seq, l.received_at,
         coalesce(lower(l.signature) = sha256(p.opad || unhex(sha256(p.ipad || l.body))), false) AS signed,
         CASE WHEN json_valid(try(decode(l.body))) THEN try(decode(l.body)) END AS text
  FROM payment_log l, pads p),
parsed AS (
  SELECT seq, received_at, signed,
         coalesce(json_type(text) = 'OBJECT'
                  AND json_type(text, '$.delivery_id') = 'VARCHAR'
                  AND json_type(text, '$.invoice_id') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(text, '$.invoice_id'),
                      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS parses,
         json_extract_string(text, '$.delivery_id') AS delivery_id,
         json_extract_string(text, '$.invoice_id') AS invoice_id
  FROM checked),
v AS (SELECT seq, received_at, delivery_id, invoice_id FROM parsed WHERE signed AND parses)
SELECT seq, received_at, CASE WHEN NOT signed THEN 'unauthorized' ELSE 'bad_request' END AS reason
FROM parsed WHERE NOT (signed AND parses)
