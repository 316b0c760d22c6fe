-- Every event labelled with its key's prefix, else the key id's first 8 characters.
SELECT e.id, e.customer_id, e.api_key_id, coalesce(k.prefix, substr(e.api_key_id, 1, 8)) AS key_label
FROM (SELECT DISTINCT id, customer_id, api_key_id FROM usage_events) e
LEFT JOIN api_keys k ON k.id = e.api_key_id
