SELECT warehouse_id, currency, time_bucket(INTERVAL 8 HOUR, create_date) AS shift_start,
    count(*) AS payments,
    coalesce(sum(amount) FILTER (payment_type = 'inbound'), 0)::DECIMAL(18, 2) AS received,
    coalesce(sum(amount) FILTER (payment_type = 'outbound'), 0)::DECIMAL(18, 2) AS paid_out
FROM (SELECT DISTINCT * FROM payments WHERE state IS DISTINCT FROM 'draft') GROUP BY 1, 2, 3
