WITH decided AS (
    SELECT DISTINCT action_id, a.folio_id, ts, state, new_value AS to_state,
        CASE WHEN new_value = 'draft' THEN 'reset_to_draft'
            WHEN f.folio_id IS NULL THEN 'unknown_folio'
            WHEN new_value IN ('sent', 'sale', 'done', 'cancel') THEN NULL
            ELSE 'unknown_state' END AS reason
    FROM desk_actions a LEFT JOIN folios f ON f.folio_id = a.folio_id WHERE kind = 'set_state'
)
SELECT action_id, folio_id, to_state, reason IS NULL AS accepted, reason,
    coalesce(last_value(if(reason IS NULL, to_state, NULL) IGNORE NULLS) OVER in_order, state)
        AS state_after
FROM decided
WINDOW in_order AS (PARTITION BY folio_id ORDER BY ts, action_id)
