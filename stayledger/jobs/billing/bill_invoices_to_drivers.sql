WITH changes AS (
    SELECT invoice_id, vehicle_id, true AS changed FROM desk_actions WHERE kind = 'set_vehicle'
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY ts DESC, action_id DESC) = 1
)
SELECT invoice_id, if(changed, c.vehicle_id, i.vehicle_id) AS vehicle_id,
    if(changed, driver_id, i.partner_id) AS partner_id, i.partner_id AS previous_partner_id,
    changed IS NOT NULL AS rebilled
FROM invoices i LEFT JOIN changes c USING (invoice_id)
LEFT JOIN vehicles v ON v.vehicle_id = c.vehicle_id
