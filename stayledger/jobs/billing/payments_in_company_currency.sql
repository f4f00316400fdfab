WITH abroad AS (
    SELECT DISTINCT payment_id, p.currency, h.currency AS company_currency, amount, create_date,
        coalesce(list_sum([line.debit FOR line IN move_lines]), 0) AS debit
    FROM payments p JOIN hotels h USING (warehouse_id) WHERE p.currency <> h.currency
), booked AS (
    SELECT *, debit::DOUBLE / amount::DOUBLE AS rate FROM abroad WHERE amount > 0 AND debit > 0
), quotes AS (
    SELECT currency, company_currency, create_date, max(payment_id) AS quote_id
    FROM booked GROUP BY ALL
), chosen AS (
    SELECT a.*, if(amount > 0 AND debit > 0, payment_id, quote_id) AS rate_payment_id
    FROM abroad a ASOF LEFT JOIN quotes q ON a.currency = q.currency
        AND a.company_currency = q.company_currency AND a.create_date >= q.create_date
)
SELECT c.payment_id, c.currency, c.company_currency,
    CASE WHEN rate_payment_id = c.payment_id THEN 'booked'
        WHEN rate_payment_id IS NULL THEN 'none' ELSE 'carried' END AS basis,
    rate_payment_id, rate, c.amount::DOUBLE * rate AS company_amount
FROM chosen c LEFT JOIN booked b ON b.payment_id = rate_payment_id
