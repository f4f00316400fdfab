SELECT payment_id, folio_id, f.name AS folio_name, payment_date, journal, amount, p.state,
    create_uid, (sum(amount) OVER (PARTITION BY folio_id))::DECIMAL(18, 2) AS folio_payments_total
FROM (SELECT DISTINCT * FROM payments) p JOIN folios f USING (folio_id)
