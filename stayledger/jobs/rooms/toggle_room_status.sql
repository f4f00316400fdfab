WITH counts AS (
    SELECT room_id, count(DISTINCT action_id) AS pressed
    FROM desk_actions WHERE kind = 'toggle_room' GROUP BY room_id
)
SELECT product_id AS room_id, coalesce(pressed, 0) AS presses, status AS status_before,
    CASE WHEN presses = 0 THEN status
        WHEN status = 'available' THEN if(presses % 2 = 1, 'occupied', 'available')
        WHEN status IN ('occupied', 'dirty') THEN if(presses % 2 = 1, 'available', 'occupied')
        ELSE status END AS status_after
FROM products LEFT JOIN counts c ON c.room_id = product_id WHERE kind = 'room'
