SELECT folio_id, product_id AS room_id, name AS room, price_unit AS rate
FROM folio_lines WHERE kind = 'room' AND folio_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folio_id ORDER BY line_id) = 1
