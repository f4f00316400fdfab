WITH reported AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_order AS starts
    FROM (
        SELECT DISTINCT action_id, room_id, ts, new_value AS status FROM desk_actions
        WHERE kind = 'room_status' AND room_id IS NOT NULL
            AND new_value IN ('available', 'occupied', 'dirty')
    )
    WINDOW in_order AS (PARTITION BY room_id ORDER BY ts, action_id)
), runs AS (
    SELECT room_id, spell_no, status, min(ts) AS valid_from, count(*) AS reports,
        first(action_id ORDER BY ts, action_id) AS action_id
    FROM (
        SELECT *,
            count(*) FILTER (starts) OVER (PARTITION BY room_id ORDER BY ts, action_id) AS spell_no
        FROM reported
    )
    GROUP BY room_id, spell_no, status
), spells AS (
    SELECT *, lead(valid_from) OVER in_order AS valid_to, lead(status) OVER in_order AS next_status
    FROM runs WINDOW in_order AS (PARTITION BY room_id ORDER BY spell_no)
), durations AS (
    SELECT warehouse_id, date_trunc('month', valid_from)::DATE AS month, count(*) AS cleanings,
        list_sort(list(floor(epoch(valid_to - valid_from))::BIGINT)) AS ascending
    FROM spells LEFT JOIN products ON product_id = room_id
    WHERE spells.status = 'dirty' AND next_status = 'available' GROUP BY 1, 2
)
SELECT warehouse_id, month, cleanings, ascending[(cleanings + 1) // 2] AS median_seconds,
    ascending[(9 * cleanings + 9) // 10] AS p90_seconds, ascending[cleanings] AS max_seconds
FROM durations
