WITH first_rooms AS (
    SELECT folio_id, product_id, true AS is_folio FROM folio_lines WHERE kind = 'room'
    QUALIFY row_number() OVER (PARTITION BY folio_id ORDER BY line_id) = 1
)
SELECT DISTINCT action_id, a.folio_id, is_folio, if(is_folio, f.partner_id, NULL) AS partner_id,
    product_id AS room_id,
    CASE WHEN f.folio_id IS NULL THEN 'unknown_folio'
        WHEN is_folio IS NULL THEN 'no_room_line' END AS error
FROM desk_actions a LEFT JOIN folios f ON f.folio_id = a.folio_id
LEFT JOIN first_rooms r ON r.folio_id = f.folio_id
WHERE kind = 'add_order'
