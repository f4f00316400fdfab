SELECT kind, category, count(*) AS products, count(DISTINCT warehouse_id) AS hotels,
    list(DISTINCT name ORDER BY name) AS names
FROM products GROUP BY kind, category
