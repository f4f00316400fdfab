WITH late AS (
    SELECT warehouse_id, currency, date_trunc('month', create_date)::DATE AS month, folio_id,
        invoice_id,
        coalesce(qty * price_unit, 0) + coalesce(round(qty * price_unit * tax_rate, 2), 0) AS charge
    FROM folio_lines JOIN folios f USING (folio_id)
    WHERE hotel_policy = 'picking' AND state IS DISTINCT FROM 'cancel'
        AND create_date > f.checkout_date
)
SELECT warehouse_id, currency, month, count(*) AS charges, count(DISTINCT folio_id) AS folios,
    sum(charge)::DECIMAL(18, 2) AS amount,
    sum(if(invoice_id IS NULL, charge, 0))::DECIMAL(18, 2) AS not_invoiced
FROM late GROUP BY warehouse_id, currency, month
