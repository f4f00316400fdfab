SELECT action_id, a.folio_id, ts AS checkout_at, count(p.payment_id) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_paid, count(p.payment_id) = 0 AS unpaid
FROM (SELECT DISTINCT * FROM desk_actions WHERE kind = 'checkout' AND folio_id IS NOT NULL) a
LEFT JOIN (SELECT DISTINCT * FROM payments WHERE payment_type = 'inbound') p
    ON p.folio_id = a.folio_id
    AND create_date BETWEEN ts - INTERVAL 2 HOUR AND ts + INTERVAL 2 HOUR
GROUP BY 1, 2, 3
