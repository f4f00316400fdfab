WITH facts AS (
    SELECT folio_id, coalesce(state, '') AS status, status IN ('cancel', 'done') AS closed,
        coalesce(invoice_status, '') = 'invoiced' AS invoiced,
        coalesce(hotel_policy, '') = 'picking' AS departed
    FROM folios
)
SELECT folio_id, NOT closed AND NOT invoiced AS can_register_payment,
    status = 'draft' AS can_print_registration,
    NOT (departed AND (closed OR invoiced)) AS can_add_charges, can_add_charges AS can_extend,
    NOT closed AND NOT departed AND status <> 'draft' AS can_checkout,
    status IN ('draft', 'sent') AS can_edit_guests_and_payments, NOT closed AS can_edit_lines
FROM facts
