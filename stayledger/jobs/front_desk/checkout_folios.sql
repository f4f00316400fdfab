WITH pressed AS (
    SELECT folio_id, min(ts) AS left_at FROM desk_actions WHERE kind = 'checkout' GROUP BY folio_id
), leaving AS (
    SELECT f.*, additional_hours, invoice_status IS NOT DISTINCT FROM 'invoiced' AS invoiced,
        if(invoiced, checkout_date, left_at) AS new_checkout
    FROM folios f JOIN pressed USING (folio_id) LEFT JOIN hotels USING (warehouse_id)
    WHERE checkout_date IS NOT NULL
), lines AS (
    SELECT folio_id, price_unit, tax_rate, epoch(new_checkout - l.checkin_date) AS span,
        coalesce(ceil(span / 86400), 0)::BIGINT + if(
            additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
        ) AS nights,
        if(kind = 'room', nights, qty) * price_unit AS net
    FROM folio_lines l JOIN leaving USING (folio_id)
), charged AS (
    SELECT folio_id, sum(net + coalesce(round(net * tax_rate, 2), 0)) AS charged
    FROM lines GROUP BY folio_id
), paid AS (
    SELECT folio_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY folio_id
)
SELECT folio_id, state, 'picking' AS hotel_policy, new_checkout AS checkout_date,
    coalesce(ceil(span / 86400), 0)::BIGINT + if(
        additional_hours > 0 AND fmod(span, 86400) / 3600 >= additional_hours, 1, 0
    ) AS nights,
    if(invoiced, coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0), coalesce(charged, 0))
        ::DECIMAL(18, 2) AS amount_total,
    (amount_total - coalesce(paid, 0))::DECIMAL(18, 2) AS amount_balance,
    CASE WHEN amount_balance > 0 THEN amount_balance END AS request_amount
FROM (SELECT *, epoch(new_checkout - checkin_date) AS span FROM leaving)
LEFT JOIN charged USING (folio_id) LEFT JOIN paid USING (folio_id)
