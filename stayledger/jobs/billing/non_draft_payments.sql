SELECT DISTINCT payment_id, name, folio_id, payment_date, amount, currency, state
FROM payments WHERE state IS DISTINCT FROM 'draft'
