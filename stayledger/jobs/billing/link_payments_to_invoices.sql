WITH links AS (
    SELECT payment_id, unnest(invoice_ids) AS invoice_id, false AS is_new FROM payments
    UNION ALL
    SELECT p.payment_id, a.invoice_id, true
    FROM desk_actions a JOIN payments p USING (folio_id)
    WHERE kind = 'create_invoice' AND a.invoice_id IN (SELECT invoice_id FROM invoices)
)
SELECT payment_id, invoice_id, bool_and(is_new) AS is_new
FROM links WHERE invoice_id IS NOT NULL GROUP BY ALL
