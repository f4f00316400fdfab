WITH lines AS (
    SELECT warehouse_id, f.currency, coalesce(qty, 0) AS typed, coalesce(price_unit, 0) AS price,
        epoch(l.checkout_date - l.checkin_date) AS span,
        coalesce(additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, false)
            AS late,
        ceil(span / 86400)::BIGINT + late::BIGINT AS nights
    FROM folio_lines l JOIN folios f USING (folio_id) LEFT JOIN hotels USING (warehouse_id)
    WHERE kind = 'room' AND state IS DISTINCT FROM 'cancel'
)
SELECT warehouse_id, currency, count(*) AS room_lines, count(*) FILTER (late) AS late_lines,
    sum(nights)::BIGINT AS billable_nights, sum(if(late, price, 0))::DECIMAL(18, 2) AS late_revenue,
    sum((nights - typed) * price)::DECIMAL(18, 2) AS unbilled_amount
FROM lines WHERE span IS NOT NULL GROUP BY warehouse_id, currency
