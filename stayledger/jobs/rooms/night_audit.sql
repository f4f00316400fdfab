WITH zones AS (
    SELECT warehouse_id, coalesce(z.name, 'UTC') AS zone_name
    FROM hotels LEFT JOIN pg_timezone_names() z ON z.name = tz
), stays AS (
    SELECT warehouse_id, room_id,
        timezone(zone_name, timezone('UTC', check_in))::DATE AS arrives,
        timezone(zone_name, timezone('UTC', check_out))::DATE AS leaves
    FROM bookings b JOIN products ON room_id = product_id JOIN zones USING (warehouse_id)
    WHERE kind = 'room' AND b.status IS DISTINCT FROM 'cancel' AND check_out > check_in
), covered AS (
    SELECT *, arrives + unnest(range(greatest(leaves - arrives, 1)))::INT AS night FROM stays
), calendar AS (
    SELECT warehouse_id,
        unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night
    FROM covered GROUP BY warehouse_id
), sizes AS (
    SELECT warehouse_id, count(*) FILTER (kind = 'room' AND active) AS rooms_active
    FROM products GROUP BY warehouse_id
)
SELECT warehouse_id, night, count(DISTINCT room_id) AS rooms_booked,
    count(DISTINCT room_id) FILTER (arrives = night) AS arrivals, rooms_active,
    rooms_booked / nullif(rooms_active, 0) AS occupancy
FROM calendar JOIN sizes USING (warehouse_id) LEFT JOIN covered USING (warehouse_id, night)
GROUP BY warehouse_id, night, rooms_active
