WITH spans AS (
    SELECT folio_id, coalesce(additional_hours, 0) AS additional_hours,
        epoch(checkout_date - checkin_date) AS span
    FROM folios LEFT JOIN hotels USING (warehouse_id)
)
SELECT folio_id, additional_hours,
    coalesce(additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, false) AS late,
    coalesce(ceil(span / 86400), 0)::BIGINT + late::BIGINT AS nights
FROM spans
