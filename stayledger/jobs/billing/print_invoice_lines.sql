SELECT line_id, invoice_id, number,
    row_number() OVER (PARTITION BY invoice_id ORDER BY line_id) AS line_no,
    if(isroom, 'Habitación: ' || coalesce(l.name, ''), l.name) AS label,
    qty, price_unit, (qty * price_unit)::DECIMAL(18, 2) AS subtotal
FROM folio_lines l JOIN invoices USING (invoice_id) LEFT JOIN products USING (product_id)
