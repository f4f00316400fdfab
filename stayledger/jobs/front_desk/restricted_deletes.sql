WITH asked AS (
    SELECT 'folio' AS record_type, a.folio_id AS record_id,
        count(DISTINCT p.payment_id) AS dependents,
        a.folio_id IN (SELECT folio_id FROM folios) AS known
    FROM (SELECT DISTINCT folio_id FROM desk_actions WHERE kind = 'delete_folio') a
    LEFT JOIN payments p USING (folio_id) GROUP BY a.folio_id
    UNION ALL
    SELECT 'vehicle', a.vehicle_id, count(i.invoice_id),
        a.vehicle_id IN (SELECT vehicle_id FROM vehicles)
    FROM (SELECT DISTINCT vehicle_id FROM desk_actions WHERE kind = 'delete_vehicle') a
    LEFT JOIN invoices i USING (vehicle_id) GROUP BY a.vehicle_id
)
SELECT record_type, record_id, dependents,
    CASE WHEN NOT known THEN 'unknown' WHEN dependents > 0 THEN 'blocked'
        ELSE 'deleted' END AS outcome
FROM asked WHERE record_id IS NOT NULL
