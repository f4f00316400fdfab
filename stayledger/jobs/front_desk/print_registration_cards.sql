WITH first_rooms AS (
    SELECT folio_id, name AS room, price_unit AS rate FROM folio_lines WHERE kind = 'room'
    QUALIFY row_number() OVER (PARTITION BY folio_id ORDER BY line_id) = 1
)
SELECT folio_id, if(state = 'draft', 'sent', state) AS state, f.name AS folio_name,
    g.name AS guest_name, g.country, g.birthday_date, g.vat, g.street, g.city, g.phone, g.email,
    g.lang, firm.name AS company, notes, room, rate, f.currency,
    1 + coalesce(list_unique(companion_ids), 0)::BIGINT AS adults, checkin_date, checkout_date,
    coalesce(ceil(span / 86400), 0)::BIGINT + if(
        additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
    ) AS days
FROM (SELECT *, epoch(checkout_date - checkin_date) AS span FROM folios) f
LEFT JOIN first_rooms USING (folio_id) LEFT JOIN hotels USING (warehouse_id)
LEFT JOIN partners g ON g.partner_id = f.partner_id
LEFT JOIN partners firm ON firm.partner_id = g.company_id
WHERE folio_id IN (SELECT folio_id FROM desk_actions WHERE kind = 'print_card')
