-- Every plan's tier list as ordered rows; null or missing up_to is unbounded.
SELECT p.id AS plan_id, p.name AS plan_name, CAST(t.i - 1 AS INTEGER) AS tier_index,
       TRY_CAST(json_extract_string(t.tier, '$.up_to') AS BIGINT) AS up_to,
       TRY_CAST(json_extract_string(t.tier, '$.unit_price_minor') AS BIGINT) AS unit_price_minor
FROM price_plans p,
     LATERAL (SELECT unnest(json_extract(p.tiers, '$[*]')) AS tier,
                     generate_subscripts(json_extract(p.tiers, '$[*]'), 1) AS i) t
