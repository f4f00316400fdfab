WITH once AS (
    SELECT DISTINCT * FROM payments
), bills AS (
    SELECT folio_id, f.name AS folio_name, amount_untaxed, amount_tax,
        (coalesce(amount_untaxed, 0) + coalesce(amount_tax, 0) - sum(amount))::DECIMAL(18, 2)
            AS amount_balance
    FROM folios f JOIN once USING (folio_id) GROUP BY 1, 2, 3, 4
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
SELECT payment_id, if(state = 'draft', 'posted', state) AS state, p.name AS reference, partner_type,
    payment_date, journal, amount, p.currency, g.name AS partner_name, street, city, vat, lang,
    folio_name, amount_untaxed, amount_tax, amount_balance, h.currency AS company_currency,
    if(p.currency = h.currency, NULL, coalesce(last_amount, 0))::DECIMAL(18, 2) AS company_amount
FROM once p LEFT JOIN partners g USING (partner_id) LEFT JOIN bills USING (folio_id)
LEFT JOIN hotels h USING (warehouse_id) LEFT JOIN last_lines USING (payment_id)
WHERE payment_id IN (SELECT payment_id FROM desk_actions WHERE kind = 'print_receipt')
