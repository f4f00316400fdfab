WITH vacated AS (
    SELECT f.warehouse_id, p.name, count(DISTINCT folio_id) AS leaving
    FROM folios f JOIN folio_lines l USING (folio_id) JOIN products p USING (product_id)
    WHERE l.kind = 'room' AND f.checkout_date IS NOT NULL
        AND folio_id IN (SELECT folio_id FROM desk_actions WHERE kind = 'checkout')
    GROUP BY ALL
)
SELECT product_id AS room_id, coalesce(leaving, 0) AS departures,
    departures > 0 AND coalesce(active, false) AS marked,
    if(marked, 'dirty', status) AS status, if(marked, 7, color) AS color
FROM products LEFT JOIN vacated USING (warehouse_id, name) WHERE kind = 'room'
