SELECT DISTINCT payment_id, p.folio_id, coalesce(p.partner_id, f.partner_id) AS partner_id, amount,
    p.currency, date_trunc('month', coalesce(payment_date, create_date))::DATE AS ledger_month,
    CASE WHEN p.folio_id IS NULL THEN NULL WHEN f.folio_id IS NULL THEN 'unknown_folio'
        WHEN f.partner_id IS NULL THEN 'no_guest' END AS error
FROM payments p LEFT JOIN folios f ON f.folio_id = p.folio_id
