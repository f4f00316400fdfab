WITH live AS (SELECT * FROM bookings WHERE status IS DISTINCT FROM 'cancel')
SELECT a.booking_id, b.booking_id AS other_booking_id, room_id,
    coalesce(a.folio_id = b.folio_id, false) AS same_folio,
    CASE WHEN a.check_in <= a.check_out AND b.check_in <= b.check_out THEN
        floor(epoch(least(a.check_out, b.check_out) - greatest(a.check_in, b.check_in)))::BIGINT
    END AS overlap_seconds
FROM live a JOIN live b USING (room_id)
WHERE a.booking_id < b.booking_id AND (
    a.check_in BETWEEN b.check_in AND b.check_out OR a.check_out BETWEEN b.check_in AND b.check_out
    OR b.check_in BETWEEN a.check_in AND a.check_out
    OR b.check_out BETWEEN a.check_in AND a.check_out
)
