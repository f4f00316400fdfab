WITH live AS (SELECT * FROM bookings WHERE status IS DISTINCT FROM 'cancel')
SELECT a.booking_id, room_id, count(*) AS conflicts, min(b.booking_id) AS first_booking_id
FROM live a JOIN live b USING (room_id)
WHERE b.booking_id < a.booking_id AND (
    a.check_in BETWEEN b.check_in AND b.check_out OR a.check_out BETWEEN b.check_in AND b.check_out
    OR b.check_in BETWEEN a.check_in AND a.check_out
    OR b.check_out BETWEEN a.check_in AND a.check_out
)
GROUP BY a.booking_id, room_id
