WITH paid AS (
    SELECT p.*, h.currency AS company_currency,
        list_sum([line.debit FOR line IN move_lines]) AS debit
    FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN hotels h USING (warehouse_id)
), carried AS (
    SELECT p.payment_id,
        last(b.debit::DOUBLE / b.amount::DOUBLE ORDER BY b.create_date, b.payment_id) AS rate
    FROM paid p JOIN paid b USING (currency, company_currency)
    WHERE currency <> company_currency AND b.amount > 0 AND b.debit > 0
        AND b.create_date <= p.create_date
    GROUP BY p.payment_id
), valued AS (
    SELECT folio_id, amount, payment_type = 'outbound' AS refund,
        p.state IS DISTINCT FROM 'draft' AS posted,
        p.currency IS DISTINCT FROM f.currency AS is_foreign,
        CASE WHEN NOT is_foreign THEN amount
            WHEN company_currency = f.currency AND amount > 0 AND debit > 0 THEN debit
            WHEN company_currency = f.currency
                THEN floor(amount::DOUBLE * rate * 100 + 0.5)::BIGINT * 0.01 END AS worth
    FROM paid p JOIN folios f USING (folio_id) LEFT JOIN carried USING (payment_id)
), charged AS (
    SELECT folio_id,
        sum(qty * price_unit + coalesce(round(qty * price_unit * tax_rate, 2), 0)) AS charges
    FROM folio_lines GROUP BY folio_id
), bills AS (
    SELECT folio_id, currency, coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0) AS saved,
        coalesce(charges, 0) AS total
    FROM folios LEFT JOIN charged USING (folio_id)
)
SELECT folio_id, currency, (saved - coalesce(sum(amount), 0))::DECIMAL(18, 2) AS desk_balance,
    CASE WHEN count(*) FILTER (posted AND worth IS NULL) = 0
        THEN total - coalesce(sum(if(refund, -worth, worth)) FILTER (posted), 0)
    END::DECIMAL(18, 2) AS true_balance,
    saved <> total AS stale_total,
    count(*) FILTER (NOT posted) AS drafts,
    count(*) FILTER (posted AND refund) AS refunds,
    count(*) FILTER (posted AND is_foreign AND worth IS NOT NULL) AS converted,
    count(*) FILTER (posted AND worth IS NULL) AS unvalued
FROM bills LEFT JOIN valued USING (folio_id)
GROUP BY folio_id, currency, saved, total HAVING desk_balance IS DISTINCT FROM true_balance
