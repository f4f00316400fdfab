SELECT order_id, o.folio_id, coalesce(list_count(order_list), 0)::INT AS entries,
    coalesce(list_sum([e.item_qty * e.item_rate FOR e IN order_list]), 0)::DECIMAL(18, 2)
        AS amount_subtotal,
    coalesce(tax, 0)::DECIMAL(18, 2) AS amount_tax,
    (amount_subtotal + coalesce(tax, 0))::DECIMAL(18, 2) AS amount_total,
    CASE WHEN is_folio AND f.folio_id IS NULL THEN 'no_folio'
        WHEN is_folio AND o.partner_id IS NULL THEN 'no_customer' END AS error
FROM restaurant_orders o LEFT JOIN folios f ON f.folio_id = o.folio_id
