SELECT CASE grouping(payment_date, journal) WHEN 0 THEN 'clerk' WHEN 1 THEN 'day'
        ELSE 'hotel' END AS scope,
    warehouse_id, currency, payment_date, create_uid, journal, count(*) AS payments,
    coalesce(sum(amount) FILTER (payment_type = 'inbound'), 0)::DECIMAL(18, 2) AS received,
    coalesce(sum(amount) FILTER (payment_type = 'outbound'), 0)::DECIMAL(18, 2) AS paid_out,
    (received - paid_out)::DECIMAL(18, 2) AS net
FROM (SELECT DISTINCT * FROM payments WHERE state IS DISTINCT FROM 'draft')
GROUP BY warehouse_id, currency,
    GROUPING SETS ((payment_date, create_uid, journal), (payment_date), ())
