WITH sold AS (
    SELECT warehouse_id, date_trunc('month', o_date)::DATE AS month,
        lower(trim(e.name, ' ')) AS dish, sum(e.item_qty)::BIGINT AS quantity,
        coalesce(sum(e.item_qty * e.item_rate), 0)::DECIMAL(18, 2) AS revenue,
        count(DISTINCT order_id) AS order_count
    FROM (SELECT *, unnest(order_list) AS e FROM restaurant_orders)
    WHERE warehouse_id IS NOT NULL AND o_date IS NOT NULL AND e.item_qty > 0 GROUP BY 1, 2, 3
)
SELECT warehouse_id, month,
    (row_number() OVER (PARTITION BY warehouse_id, month ORDER BY quantity DESC, dish))::INT
        AS place,
    dish, quantity, revenue, order_count
FROM sold WHERE dish <> '' QUALIFY place <= 5
