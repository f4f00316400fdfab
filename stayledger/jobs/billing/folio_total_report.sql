WITH stays AS (
    SELECT 'folio' AS row_type, folio_id, currency, f.name AS folio_name, p.name AS customer,
        checkin_date, checkout_date,
        (coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0))::DECIMAL(18, 2) AS amount_total
    FROM folios f LEFT JOIN partners p USING (partner_id)
    WHERE checkin_date::DATE BETWEEN DATE '2019-04-01' AND DATE '2019-09-30'
        AND checkout_date::DATE BETWEEN DATE '2019-04-01' AND DATE '2019-09-30'
)
SELECT * FROM stays
UNION ALL
SELECT 'net_total', NULL, currency, NULL, NULL, NULL, NULL, sum(amount_total)::DECIMAL(18, 2)
FROM stays GROUP BY currency
