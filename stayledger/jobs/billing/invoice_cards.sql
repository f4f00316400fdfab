SELECT invoice_id, number, p.name AS partner_name, v.name AS vehicle_name, amount_total_signed,
    currency, date_invoice, state,
    CASE WHEN state IN ('draft', 'cancel') THEN 'default' WHEN state = 'none' THEN 'danger'
        WHEN state IN ('proforma', 'proforma2', 'open') THEN 'warning'
        WHEN state = 'paid' THEN 'success' END AS state_class
FROM invoices LEFT JOIN partners p USING (partner_id) LEFT JOIN vehicles v USING (vehicle_id)
