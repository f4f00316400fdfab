WITH lines AS (
    SELECT f.warehouse_id, currency, category, (qty * price_unit)::DOUBLE AS amount,
        l.checkin_date::DATE AS arrives, greatest(l.checkout_date::DATE - arrives, 1) AS nights
    FROM folio_lines l JOIN folios f USING (folio_id) LEFT JOIN products USING (product_id)
    WHERE l.kind = 'room' AND state IS DISTINCT FROM 'cancel' AND qty * price_unit IS NOT NULL
        AND l.checkin_date IS NOT NULL AND l.checkout_date IS NOT NULL
)
SELECT warehouse_id, currency, category, date_trunc('month', night)::DATE AS month,
    count(*) AS room_nights, sum(amount / nights) AS revenue, avg(amount / nights) AS average_rate
FROM (SELECT *, arrives + unnest(range(nights))::INT AS night FROM lines) GROUP BY ALL
