-- The line items of the invoice with the greatest total.
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, description, units, unit_price_minor,
       total_minor, overridden_at
FROM invoice_line_items
WHERE invoice_id = (SELECT id FROM invoices ORDER BY total_minor DESC, id LIMIT 1)
