WITH RECURSIVE descent AS (
    SELECT folio_id, folio_id AS root_folio_id, 0 AS depth, checkin_date AS root_checkin
    FROM folios f WHERE NOT EXISTS (SELECT 1 FROM folios o WHERE o.folio_id = f.copied_from)
    UNION ALL
    SELECT f.folio_id, root_folio_id, depth + 1, root_checkin
    FROM descent d JOIN folios f ON f.copied_from = d.folio_id
)
SELECT folio_id, root_folio_id, depth, (checkin_date::DATE - root_checkin::DATE)::INT AS days_moved
FROM folios LEFT JOIN descent USING (folio_id) WHERE copied_from IS NOT NULL
