SELECT room_id, new_value AS status, ts AS status_at, action_id FROM desk_actions
WHERE kind = 'room_status' AND room_id IS NOT NULL
    AND new_value IN ('available', 'occupied', 'dirty')
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY ts DESC, action_id DESC) = 1
