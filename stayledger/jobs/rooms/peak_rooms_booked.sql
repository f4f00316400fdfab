WITH live AS (
    SELECT warehouse_id, room_id, check_in, check_out
    FROM bookings b JOIN products ON room_id = product_id
    WHERE kind = 'room' AND warehouse_id IS NOT NULL
        AND b.status IS DISTINCT FROM 'cancel' AND check_in <= check_out
), held AS (
    SELECT warehouse_id, instant, count(DISTINCT room_id) AS rooms
    FROM (SELECT DISTINCT check_in AS instant FROM live)
    JOIN live ON instant BETWEEN check_in AND check_out GROUP BY ALL
), scoped AS (
    SELECT 'hotel' AS scope, * FROM held
    UNION ALL
    SELECT 'chain', NULL, instant, sum(rooms)::BIGINT FROM held GROUP BY instant
)
SELECT scope, warehouse_id, rooms AS peak_rooms, instant AS peak_at FROM scoped
QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY rooms DESC, instant) = 1
