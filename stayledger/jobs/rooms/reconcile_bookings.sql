WITH stays AS (
    SELECT *, row_number() OVER (PARTITION BY folio_id, room_id, check_in, check_out ORDER BY line_id) AS nth
    FROM (
        SELECT l.line_id, l.folio_id, l.product_id AS room_id,
               coalesce(l.checkin_date, f.checkin_date) AS check_in,
               coalesce(l.checkout_date, f.checkout_date) AS check_out
        FROM folio_lines l JOIN folios f USING (folio_id)
        WHERE l.kind = 'room' AND l.product_id IS NOT NULL AND f.state IS DISTINCT FROM 'cancel'
    )
), live AS (
    SELECT *, row_number() OVER (PARTITION BY folio_id, room_id, check_in, check_out ORDER BY booking_id) AS nth
    FROM bookings
    WHERE room_id IS NOT NULL AND status IS DISTINCT FROM 'cancel' AND folio_id IN (SELECT folio_id FROM folios)
), kept AS (
    SELECT s.line_id, b.booking_id, s.folio_id, s.room_id, 'kept' AS outcome, s.check_in, s.check_out,
           b.check_in AS previous_check_in, b.check_out AS previous_check_out
    FROM stays s JOIN live b
      ON s.folio_id = b.folio_id AND s.room_id = b.room_id AND s.nth = b.nth
     AND s.check_in IS NOT DISTINCT FROM b.check_in AND s.check_out IS NOT DISTINCT FROM b.check_out
), other_stays AS (
    SELECT *, row_number() OVER (
        PARTITION BY folio_id, room_id ORDER BY check_in NULLS LAST, check_out NULLS LAST, line_id) AS turn
    FROM stays ANTI JOIN kept USING (line_id)
), other_bookings AS (
    SELECT *, row_number() OVER (
        PARTITION BY folio_id, room_id ORDER BY check_in NULLS LAST, check_out NULLS LAST, booking_id) AS turn
    FROM live ANTI JOIN kept USING (booking_id)
)
SELECT * FROM kept
UNION ALL
SELECT line_id, booking_id, folio_id, room_id,
       CASE WHEN booking_id IS NULL THEN 'added' WHEN line_id IS NULL THEN 'released' ELSE 'moved' END,
       s.check_in, s.check_out, b.check_in, b.check_out
FROM other_stays s FULL JOIN other_bookings b USING (folio_id, room_id, turn)
