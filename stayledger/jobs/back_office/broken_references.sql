WITH expected(reference, target) AS (
    VALUES ('folios.partner_id', 'partners'), ('folios.companion_ids', 'partners'),
        ('folio_lines.folio_id', 'folios'), ('payments.folio_id', 'folios'),
        ('desk_actions.folio_id', 'folios'), ('folio_lines.product_id', 'products'),
        ('bookings.room_id', 'products'), ('invoices.vehicle_id', 'vehicles')
), uses(reference, id) AS (
    SELECT 'folios.partner_id', partner_id FROM folios
    UNION ALL SELECT 'folios.companion_ids', unnest(companion_ids) FROM folios
    UNION ALL SELECT 'folio_lines.folio_id', folio_id FROM folio_lines
    UNION ALL SELECT 'payments.folio_id', folio_id FROM (SELECT DISTINCT * FROM payments)
    UNION ALL SELECT 'desk_actions.folio_id', folio_id FROM (SELECT DISTINCT * FROM desk_actions)
    UNION ALL SELECT 'folio_lines.product_id', product_id FROM folio_lines
    UNION ALL SELECT 'bookings.room_id', room_id FROM bookings
    UNION ALL SELECT 'invoices.vehicle_id', vehicle_id FROM invoices
), known(target, id) AS (
    SELECT 'partners', partner_id FROM partners
    UNION ALL SELECT 'folios', folio_id FROM folios
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'vehicles', vehicle_id FROM vehicles
)
SELECT e.reference, count(u.reference) AS checked, count(u.reference) - count(u.id) AS missing,
    count(u.id) - count(k.id) AS broken, count(DISTINCT u.id) - count(DISTINCT k.id) AS broken_ids
FROM expected e LEFT JOIN uses u ON u.reference = e.reference
LEFT JOIN known k ON k.target = e.target AND k.id = u.id
GROUP BY e.reference
