SELECT folio_id, partner_id, row_number() OVER so_far AS stay_no,
    lag(folio_id) OVER so_far AS previous_folio_id,
    (checkin_date::DATE - (max(checkout_date) OVER earlier)::DATE)::INT AS days_away,
    coalesce(max(checkout_date) OVER earlier >= checkin_date, false) AS overlapping,
    count(DISTINCT warehouse_id) OVER so_far AS hotels_visited
FROM folios
WHERE partner_id IS NOT NULL AND checkin_date IS NOT NULL AND state IS DISTINCT FROM 'cancel'
WINDOW so_far AS (PARTITION BY partner_id ORDER BY checkin_date, folio_id),
    earlier AS (
        PARTITION BY partner_id ORDER BY checkin_date, folio_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
