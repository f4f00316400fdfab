WITH paid AS (
    SELECT folio_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY folio_id
)
SELECT folio_id, partner_id, currency,
    (coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0))::DECIMAL(18, 2) AS amount_total,
    coalesce(paid, 0)::DECIMAL(18, 2) AS amount_payments,
    (amount_total - amount_payments)::DECIMAL(18, 2) AS amount_balance
FROM folios LEFT JOIN paid USING (folio_id)
