-- Every invoice with its lines sorted by line id, line count and units.
WITH l AS (SELECT invoice_id,
                  list({'id': id, 'description': description, 'units': units,
                        'unit_price_minor': unit_price_minor, 'total_minor': total_minor,
                        'overridden_at': overridden_at} ORDER BY id) AS lines,
                  sum(units) AS total_units
           FROM invoice_line_items GROUP BY invoice_id)
SELECT i.id, i.customer_id, i.period_start, i.status, i.total_minor,
       CAST(coalesce(len(l.lines), 0) AS INTEGER) AS line_count,
       CAST(coalesce(l.total_units, 0) AS BIGINT) AS total_units, coalesce(l.lines, []) AS lines
FROM invoices i LEFT JOIN l ON l.invoice_id = i.id
