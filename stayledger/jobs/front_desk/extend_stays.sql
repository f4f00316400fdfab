WITH presses AS (
    SELECT folio_id, count(DISTINCT action_id) AS presses, min(ts) AS first_press
    FROM desk_actions WHERE kind = 'add_day' GROUP BY folio_id
), moved AS (
    SELECT folio_id, checkin_date, first_press, additional_hours,
        checkout_date + presses * INTERVAL 24 HOUR AS new_checkout
    FROM folios JOIN presses USING (folio_id) LEFT JOIN hotels USING (warehouse_id)
    WHERE checkout_date IS NOT NULL
), records AS (
    SELECT 'folio' AS record_type, folio_id AS record_id, folio_id, new_checkout, additional_hours,
        epoch(new_checkout - checkin_date) AS span, false AS keeps_qty, NULL::BIGINT AS qty
    FROM moved
    UNION ALL
    SELECT 'line', line_id, folio_id, new_checkout, additional_hours,
        epoch(new_checkout - coalesce(l.checkin_date, first_press)), kind <> 'room', qty
    FROM folio_lines l JOIN moved USING (folio_id)
), counted AS (
    SELECT *,
        coalesce(ceil(span / 86400), 0)::BIGINT + if(
            additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
        ) AS nights
    FROM records
)
SELECT record_type, record_id, folio_id, new_checkout AS checkout_date,
    if(keeps_qty, qty, nights) AS quantity
FROM counted
