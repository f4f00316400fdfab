WITH entries AS (
    SELECT 'charge' AS entry_type, line_id AS entry_id, folio_id, create_date AS entry_time,
        coalesce(qty * price_unit, 0) + coalesce(round(qty * price_unit * tax_rate, 2), 0) AS amount
    FROM folio_lines
    UNION ALL
    SELECT DISTINCT 'payment', payment_id, folio_id, create_date, -amount FROM payments
)
SELECT entry_type, entry_id, folio_id, row_number() OVER in_order AS entry_no, entry_time,
    amount::DECIMAL(18, 2) AS amount, (sum(amount) OVER in_order)::DECIMAL(18, 2) AS balance
FROM entries SEMI JOIN folios USING (folio_id)
WINDOW in_order AS (PARTITION BY folio_id ORDER BY entry_time, entry_type = 'payment', entry_id)
