WITH once AS (
    SELECT DISTINCT * FROM payments
), last_lines AS (
    SELECT payment_id, if(line.credit <> 0, line.credit, line.debit) AS last_amount
    FROM (
        SELECT payment_id, unnest(move_lines) AS line, generate_subscripts(move_lines, 1) AS place
        FROM once
    )
    WHERE line IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY line.move_line_id DESC NULLS LAST, place DESC
    ) = 1
)
SELECT payment_id, amount, p.currency, h.currency AS company_currency,
    if(p.currency = h.currency, NULL, coalesce(last_amount, 0))::DECIMAL(18, 2) AS company_amount
FROM once p LEFT JOIN hotels h USING (warehouse_id) LEFT JOIN last_lines USING (payment_id)
