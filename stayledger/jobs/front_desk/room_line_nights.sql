WITH dated AS (
    SELECT line_id, folio_id, qty, additional_hours,
        coalesce(l.checkin_date, f.checkin_date, create_date) AS checkin_date,
        coalesce(l.checkout_date, f.checkout_date, create_date) AS checkout_date
    FROM folio_lines l LEFT JOIN folios f USING (folio_id) LEFT JOIN hotels USING (warehouse_id)
    WHERE kind = 'room'
)
SELECT line_id, folio_id, checkin_date, checkout_date,
    coalesce(ceil(span / 86400), 0)::BIGINT + if(
        additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
    ) AS nights,
    qty IS DISTINCT FROM nights AS qty_differs
FROM (SELECT *, epoch(checkout_date - checkin_date) AS span FROM dated)
