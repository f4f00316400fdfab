WITH live AS (
    SELECT room_id, check_in, check_out FROM bookings
    WHERE status IS DISTINCT FROM 'cancel' AND check_in <= check_out
), block_ends AS (
    SELECT DISTINCT room_id, check_out AS free_from FROM live a
    WHERE NOT EXISTS (
        SELECT 1 FROM live b
        WHERE b.room_id = a.room_id AND b.check_in <= a.check_out AND a.check_out < b.check_out
    )
)
SELECT room_id, free_from, min(check_in) AS free_until,
    floor(epoch(free_until - free_from) / 86400)::BIGINT AS whole_days
FROM block_ends JOIN live USING (room_id) WHERE check_in > free_from GROUP BY room_id, free_from
