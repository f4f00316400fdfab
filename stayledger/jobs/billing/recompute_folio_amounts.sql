WITH charged AS (
    SELECT folio_id, sum(qty * price_unit) AS net, sum(round(qty * price_unit * tax_rate, 2)) AS tax
    FROM folio_lines GROUP BY folio_id
), paid AS (
    SELECT folio_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY folio_id
)
SELECT folio_id,
    coalesce(net, 0)::DECIMAL(18, 2) AS amount_untaxed,
    coalesce(tax, 0)::DECIMAL(18, 2) AS amount_tax,
    (coalesce(net, 0) + coalesce(tax, 0))::DECIMAL(18, 2) AS amount_total,
    coalesce(paid, 0)::DECIMAL(18, 2) AS amount_payments,
    (amount_total - amount_payments)::DECIMAL(18, 2) AS amount_balance,
    f.amount_untaxed IS DISTINCT FROM coalesce(net, 0)
        OR f.amount_tax IS DISTINCT FROM coalesce(tax, 0) AS was_stale
FROM folios f LEFT JOIN charged USING (folio_id) LEFT JOIN paid USING (folio_id)
