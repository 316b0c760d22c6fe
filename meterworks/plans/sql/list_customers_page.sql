-- First 100 customers, newest sign-ups first, with the total.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, name,
       email, created_at, (SELECT count(*) FROM customers) AS total
FROM customers QUALIFY rank <= 100
