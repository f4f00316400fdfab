WITH paid AS (
    SELECT folio_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY folio_id
), aged AS (
    SELECT *, DATE '2020-01-01' - checkout_date::DATE AS age,
        coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0) - coalesce(paid, 0) AS balance
    FROM folios LEFT JOIN paid USING (folio_id)
)
SELECT warehouse_id, currency,
    CASE WHEN age IS NULL THEN 'undated' WHEN age <= 0 THEN 'not_due' WHEN age <= 30 THEN '1-30'
        WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
    count(*) AS folios, count(DISTINCT partner_id) AS guests,
    sum(balance)::DECIMAL(18, 2) AS amount_due
FROM aged WHERE balance > 0 AND state IS DISTINCT FROM 'cancel' GROUP BY ALL
