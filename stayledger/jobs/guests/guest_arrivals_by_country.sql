WITH people AS (
    SELECT folio_id, partner_id AS person FROM folios
    UNION
    SELECT folio_id, unnest(companion_ids) FROM folios
)
SELECT warehouse_id, date_trunc('month', checkin_date)::DATE AS month, country,
    count(*) AS arrivals, count(DISTINCT person) AS persons,
    count(*) FILTER (
        birthday_date <= checkin_date AND checkin_date < birthday_date + INTERVAL 18 YEAR
    ) AS minors,
    count(*) FILTER (replace(coalesce(vat, ''), ' ', '') = '') AS without_id
FROM folios JOIN people USING (folio_id) JOIN partners p ON p.partner_id = person
WHERE state IN ('sale', 'done') AND checkin_date IS NOT NULL GROUP BY ALL
