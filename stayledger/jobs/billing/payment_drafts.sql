SELECT DISTINCT action_id, a.folio_id, partner_id,
    CASE WHEN partner_id IS NOT NULL THEN 'inbound' END AS payment_type,
    CASE WHEN f.folio_id IS NULL THEN 'unknown_folio'
        WHEN partner_id IS NULL THEN 'no_guest' END AS error
FROM desk_actions a LEFT JOIN folios f ON f.folio_id = a.folio_id
WHERE kind = 'register_payment'
