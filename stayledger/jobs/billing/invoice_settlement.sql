WITH paid AS (
    SELECT payment_id, folio_id, currency, amount,
        sum(amount) OVER (PARTITION BY folio_id, currency ORDER BY create_date, payment_id) AS upto
    FROM (SELECT DISTINCT * FROM payments)
    WHERE payment_type = 'inbound' AND state IS DISTINCT FROM 'draft' AND amount > 0
), billed AS (
    SELECT invoice_id, folio_id, currency, amount_total_signed AS amount,
        sum(amount_total_signed) OVER (
            PARTITION BY folio_id, currency ORDER BY date_invoice NULLS LAST, invoice_id
        ) AS upto
    FROM invoices WHERE state IN ('open', 'paid') AND amount_total_signed > 0
)
SELECT payment_id, invoice_id, folio_id,
    (least(p.upto, i.upto) - greatest(p.upto - p.amount, i.upto - i.amount))::DECIMAL(18, 2)
        AS amount_applied,
    greatest(i.upto - p.upto, 0)::DECIMAL(18, 2) AS invoice_residual
FROM paid p JOIN billed i USING (folio_id, currency)
WHERE p.upto - p.amount < i.upto AND i.upto - i.amount < p.upto
