WITH entries AS (
    SELECT folio_id, date_trunc('month', create_date)::DATE AS month, 0 AS paid,
        coalesce(qty * price_unit, 0)
            + coalesce(round(qty * price_unit * tax_rate, 2), 0) AS charged
    FROM folio_lines
    UNION ALL
    SELECT folio_id, date_trunc('month', coalesce(payment_date, create_date))::DATE, amount, 0
    FROM (SELECT DISTINCT * FROM payments)
), sums AS (
    SELECT warehouse_id, currency, month, sum(charged) AS charged, sum(paid) AS paid
    FROM entries JOIN folios USING (folio_id) GROUP BY ALL
), calendar AS (
    SELECT warehouse_id, currency,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sums GROUP BY warehouse_id, currency
), months AS (
    SELECT c.*, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid
    FROM calendar c LEFT JOIN sums s ON c.month = s.month
        AND c.warehouse_id IS NOT DISTINCT FROM s.warehouse_id
        AND c.currency IS NOT DISTINCT FROM s.currency
)
SELECT warehouse_id, currency, month,
    (sum(charged - paid) OVER so_far - charged + paid)::DECIMAL(18, 2) AS opening_balance,
    charged::DECIMAL(18, 2) AS charged, paid::DECIMAL(18, 2) AS paid,
    (sum(charged - paid) OVER so_far)::DECIMAL(18, 2) AS closing_balance
FROM months
WINDOW so_far AS (PARTITION BY warehouse_id, currency ORDER BY month)
