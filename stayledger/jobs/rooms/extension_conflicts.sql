WITH added AS (
    SELECT folio_id, f.checkout_date AS old_checkout,
        f.checkout_date + count(DISTINCT action_id) * INTERVAL 24 HOUR AS new_checkout
    FROM folios f JOIN desk_actions USING (folio_id) WHERE kind = 'add_day' GROUP BY 1, 2
)
SELECT DISTINCT a.folio_id, booking_id, room_id, b.folio_id AS other_folio_id, new_checkout
FROM added a JOIN folio_lines USING (folio_id) JOIN bookings b ON room_id = product_id
WHERE kind = 'room' AND status IS DISTINCT FROM 'cancel' AND b.folio_id IS DISTINCT FROM a.folio_id
    AND (check_in BETWEEN old_checkout AND new_checkout
        OR check_out BETWEEN old_checkout AND new_checkout
        OR old_checkout BETWEEN check_in AND check_out
        OR new_checkout BETWEEN check_in AND check_out)
