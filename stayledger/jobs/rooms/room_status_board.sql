WITH board AS (
    SELECT product_id AS room_id, warehouse_id, coalesce(status, 'available') AS status, name,
        list_price, capacity, color
    FROM products WHERE kind = 'room' AND active
)
SELECT *, count(*) OVER (PARTITION BY warehouse_id, status) AS rooms_in_hotel,
    count(*) OVER (PARTITION BY status) AS rooms_in_chain
FROM board
