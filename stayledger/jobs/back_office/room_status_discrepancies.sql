SELECT action_id, a.room_id, ts, new_value AS status, max(check_out) AS booked_until
FROM desk_actions a
LEFT JOIN (SELECT * FROM bookings WHERE status IS DISTINCT FROM 'cancel') b
    ON b.room_id = a.room_id AND ts BETWEEN check_in AND check_out
WHERE kind = 'room_status' AND a.room_id IS NOT NULL
GROUP BY action_id, a.room_id, ts, new_value
HAVING new_value = if(booked_until IS NULL, 'occupied', 'available')
