WITH moved AS (
    SELECT folio_id, f.warehouse_id, f.checkin_date, count(DISTINCT action_id) AS days_added,
        f.checkout_date + days_added * INTERVAL 24 HOUR AS new_checkout
    FROM folios f JOIN desk_actions USING (folio_id)
    WHERE kind = 'add_day' AND f.checkout_date IS NOT NULL GROUP BY 1, 2, 3, f.checkout_date
)
SELECT folio_id, days_added, new_checkout AS checkout_date,
    coalesce(ceil(span / 86400), 0)::BIGINT + if(
        additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
    ) AS nights
FROM (SELECT *, epoch(new_checkout - checkin_date) AS span FROM moved)
LEFT JOIN hotels USING (warehouse_id)
