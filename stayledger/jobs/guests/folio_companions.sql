WITH listed AS (
    SELECT DISTINCT folio_id, unnest(companion_ids) AS partner_id,
        1 + list_unique(companion_ids)::BIGINT AS adults
    FROM folios
)
SELECT folio_id, partner_id, name, country, birthday_date, vat, adults
FROM listed JOIN partners USING (partner_id)
