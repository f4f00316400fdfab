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
)
SELECT action_id, product_id AS room_id, list_price
FROM searches JOIN products USING (warehouse_id) ANTI JOIN taken USING (action_id, product_id)
WHERE kind = 'room' AND active
