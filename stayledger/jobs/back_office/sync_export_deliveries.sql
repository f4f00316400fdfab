WITH placed AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') || ',' AS line,
           max(line_id) FILTER (line_no = 1)
               OVER (PARTITION BY warehouse_id, kind, file_name ORDER BY line_id) AS delivery_id
    FROM import_lines
), split AS (
    SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM placed
    WHERE line_no > 1 AND delivery_id IS NOT NULL AND regexp_full_match(line, '(?:(?:"(?:[^"]|"")*"|[^",]*),)*')
), readable AS (
    SELECT *,
           [f IN ('', 'True', 'False') FOR f IN fields] AS flag,
           [regexp_full_match(f, '(-?[0-9]{1,9})?') FOR f IN fields] AS whole,
           [regexp_full_match(f, '(-?[0-9]{1,16}(\.[0-9]{1,2})?)?') FOR f IN fields] AS price
    FROM split
), records AS (
    SELECT delivery_id,
           CASE kind WHEN 'menu' THEN trim(fields[4], ' ')
                     WHEN 'labels' THEN fields[1] || ':' || fields[2]
                     ELSE fields[1] END AS entry,
           warehouse_id, kind, file_name, max(line_id) AS line_id, arg_max(fields, line_id) AS fields
    FROM readable
    WHERE CASE kind
        WHEN 'rooms' THEN len(fields) = 24 AND fields[1] <> '' AND fields[14] <> ''
            AND list_bool_and(list_select(flag, [2, 9, 10, 11, 18, 19, 20])
                || list_select(whole, [3, 12, 13]) || list_select(price, [6, 15, 16, 17]))
        WHEN 'menu' THEN len(fields) = 7 AND trim(fields[4], ' ') <> '' AND flag[3] AND flag[6] AND price[5]
        WHEN 'ids' THEN len(fields) = 2 AND regexp_full_match(fields[2], '[0-9]{1,18}')
        WHEN 'labels' THEN len(fields) = 3 END
    GROUP BY 1, 2, 3, 4, 5
), omissions AS (
    SELECT min(later.delivery_id) AS delivery_id, r.entry, warehouse_id, kind, file_name, r.delivery_id AS sent_at
    FROM records r JOIN records later USING (warehouse_id, kind, file_name)
    WHERE kind = 'menu' AND later.delivery_id > r.delivery_id
    GROUP BY r.entry, warehouse_id, kind, file_name, r.delivery_id
), steps AS (
    SELECT * FROM records
    UNION ALL BY NAME
    SELECT * EXCLUDE (sent_at) FROM omissions o
    WHERE NOT EXISTS (
        SELECT 1 FROM records r
        WHERE r.warehouse_id = o.warehouse_id AND r.kind = o.kind AND r.entry = o.entry
          AND r.delivery_id > o.sent_at AND r.delivery_id <= o.delivery_id)
)
SELECT *,
       CASE WHEN fields IS NULL THEN 'removed'
            WHEN lag(fields) OVER history IS NULL THEN 'added'
            WHEN lag(fields) OVER history = fields THEN 'unchanged'
            ELSE 'changed' END AS change,
       fields IS NOT NULL AND lead(delivery_id) OVER history IS NULL AS in_force
FROM steps
WINDOW history AS (PARTITION BY warehouse_id, kind, entry ORDER BY delivery_id)
