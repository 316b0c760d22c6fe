-- Customers whose lower-cased name or email contains 'lab'.
SELECT id, name, email FROM customers
WHERE contains(lower(name), lower('LAB')) OR contains(lower(email), lower('LAB'))
