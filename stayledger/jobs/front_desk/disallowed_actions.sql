WITH facts AS (
    SELECT folio_id, coalesce(state, '') IN ('cancel', 'done') AS closed,
        coalesce(state, '') = 'draft' AS draft,
        coalesce(invoice_status, '') = 'invoiced' AS invoiced,
        coalesce(hotel_policy, '') = 'picking' AS departed
    FROM folios
)
SELECT action_id, kind, folio_id, user_id, count(*) OVER (PARTITION BY user_id) AS user_total
FROM (SELECT DISTINCT * FROM desk_actions) JOIN facts USING (folio_id)
WHERE (kind = 'register_payment' AND (closed OR invoiced))
    OR (kind = 'print_card' AND NOT draft)
    OR (kind IN ('add_order', 'add_day') AND departed AND (closed OR invoiced))
    OR (kind = 'checkout' AND (closed OR draft OR departed))
