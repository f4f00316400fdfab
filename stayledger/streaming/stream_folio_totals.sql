WITH charged AS (
    SELECT folio_id, sum(qty * price_unit) AS net, sum(round(qty * price_unit * tax_rate, 2)) AS tax
    FROM folio_lines GROUP BY folio_id
), paid AS (
    SELECT folio_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY folio_id
)
SELECT folio_id, coalesce(net, 0)::DECIMAL(18, 2) AS amount_untaxed,
    coalesce(tax, 0)::DECIMAL(18, 2) AS amount_tax,
    coalesce(paid, 0)::DECIMAL(18, 2) AS amount_payments,
    (amount_untaxed + amount_tax - amount_payments)::DECIMAL(18, 2) AS amount_balance
FROM charged FULL JOIN paid USING (folio_id) WHERE folio_id IS NOT NULL
