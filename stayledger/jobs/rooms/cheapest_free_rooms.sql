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
), candidates AS (
    SELECT action_id, category, product_id, list_price, t.action_id IS NULL AS is_free
    FROM searches JOIN products USING (warehouse_id) LEFT JOIN taken t USING (action_id, product_id)
    WHERE kind = 'room' AND active
)
SELECT action_id, category, count(*) AS rooms, count(*) FILTER (is_free) AS free_rooms,
    first(product_id ORDER BY list_price NULLS LAST, product_id) FILTER (is_free) AS room_id,
    min(list_price) FILTER (is_free) AS list_price
FROM candidates GROUP BY action_id, category
