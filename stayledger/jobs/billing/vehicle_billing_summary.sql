SELECT vehicle_id, currency, date_trunc('month', date_invoice)::DATE AS month, driver_id,
    d.name AS driver_name, count(*) AS invoices,
    coalesce(sum(amount_total_signed), 0)::DECIMAL(18, 2) AS amount_billed,
    coalesce(sum(amount_total_signed) FILTER (state = 'open'), 0)::DECIMAL(18, 2) AS amount_open,
    count(*) FILTER (i.partner_id IS DISTINCT FROM driver_id) AS not_to_driver
FROM invoices i JOIN vehicles USING (vehicle_id) LEFT JOIN partners d ON d.partner_id = driver_id
WHERE state IN ('open', 'paid') GROUP BY ALL
