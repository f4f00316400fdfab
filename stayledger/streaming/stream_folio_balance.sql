SELECT folio_id, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS amount_payments,
    (coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0) - sum(amount))::DECIMAL(18, 2)
        AS amount_balance,
    max(create_date) AS last_payment_at
FROM (SELECT DISTINCT * FROM payments) JOIN folios USING (folio_id)
GROUP BY folio_id, amount_untaxed, amount_tax
