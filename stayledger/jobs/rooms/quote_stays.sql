WITH searches AS (
    SELECT DISTINCT action_id, warehouse_id,
        coalesce(checkin_date, ts) AS wanted_in, coalesce(checkout_date, ts) AS wanted_out
    FROM desk_actions WHERE kind = 'search_rooms'
), taken AS (
    SELECT DISTINCT action_id, product_id
    FROM searches JOIN products USING (warehouse_id) JOIN bookings b ON room_id = product_id
    WHERE b.status IS DISTINCT FROM 'cancel' AND (
        check_in BETWEEN wanted_in AND wanted_out OR check_out BETWEEN wanted_in AND wanted_out
        OR wanted_in BETWEEN check_in AND check_out OR wanted_out BETWEEN check_in AND check_out
    )
), offered AS (
    SELECT action_id, list(product_id ORDER BY product_id) AS free_room_ids
    FROM searches JOIN products USING (warehouse_id) ANTI JOIN taken USING (action_id, product_id)
    WHERE kind = 'room' AND active GROUP BY action_id
)
SELECT action_id, wanted_in AS checkin_date, wanted_out AS checkout_date,
    coalesce(ceil(span / 86400), 0)::BIGINT + if(
        additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
    ) AS nights,
    coalesce(free_room_ids, []) AS free_room_ids
FROM (SELECT *, epoch(wanted_out - wanted_in) AS span FROM searches)
LEFT JOIN offered USING (action_id) LEFT JOIN hotels USING (warehouse_id)
